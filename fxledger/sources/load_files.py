"""CSV files for another warehouse's bulk load.

Each table becomes one folder of UTF-8 files that all start with a header.
NULL is an unquoted nothing, an empty text is ``""``; texts are quoted only
where they hold a comma, a quote or a line break.  Rows that the target's
table definitions would refuse go to a folder of their own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxledger.functions.columns import is_blank
from fxledger.schemas import MART_COLUMNS, OPERATION_COLUMNS, RATE_COLUMNS, TEXT_WIDTHS
from fxledger.sources.warehouse import Warehouse

PUBLISHED = {
    "staging.transactions": ("staging_transactions", OPERATION_COLUMNS),
    "staging.currencies": ("staging_currencies", RATE_COLUMNS),
    "staging.currency_rates_current": ("staging_currency_rates_current", RATE_COLUMNS),
    "dwh.global_metrics": ("dwh_global_metrics", MART_COLUMNS),
}
SET_ASIDE = "staging.transactions.refused"
ROWS_PER_TASK = 1 << 33  # how far apart monotonically_increasing_id numbers the tasks


def csv_field(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        # As text, a wall-clock time drops trailing zeros of its fraction; date_format would shift it by time zone.
        plain = value.cast("string")
        text = F.rpad(F.when(plain.contains("."), plain).otherwise(F.concat(plain, F.lit("."))), 26, "0")
    elif isinstance(field.dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when((value == "") | value.rlike('[,"\\r\\n]'), quoted).otherwise(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_records(rows: DataFrame) -> DataFrame:
    """Each row as one CSV record."""
    return rows.select(F.concat_ws(",", *map(csv_field, rows.schema.fields)).alias("record"))


def refused() -> Column:
    """Whether the transactions table refuses a row: no id, or a text longer than its column."""
    too_long = (F.coalesce(F.length(c) > width, F.lit(False)) for c, width in TEXT_WIDTHS.items())
    return reduce(Column.__or__, too_long, is_blank("operation_id"))


def _write(records: DataFrame, header: str, folder: str) -> None:
    """Every task writes one file, so the first record of a task carries the header.

    The first task writes the header alone: it is the only one that leaves a
    file when it has no records.
    """
    first = F.monotonically_increasing_id() % ROWS_PER_TASK == 0
    with_header = records.select(F.when(first, F.concat(F.lit(header + "\n"), "record")).otherwise(F.col("record")))
    alone = records.sparkSession.range(0, 1, 1, 1).select(F.lit(header))
    alone.unionAll(with_header).write.option("maxRecordsPerFile", 0).text(folder)


def write_load_files(wh: Warehouse) -> DataFrame:
    """Write the load files of staging and mart; returns their records as (table_name, record).

    The records are taken from the warehouse's tables whenever they are read.

    All folders are new and replace the earlier ones in one step:
    :func:`load_folders` names those that hold.
    """
    folders, written = {}, []
    for name, (table, columns) in PUBLISHED.items():
        rows = wh.table(table)
        parts = {name: rows}
        if table == "staging_transactions":
            parts = {name: rows.where(~refused()), SET_ASIDE: rows.where(refused())}
        for target, part in parts.items():
            records = csv_records(part.select(*columns))
            folders[f"load_files/{target}"] = folder = wh.versions.new_folder("load_files")
            _write(records, ",".join(columns), folder)
            if target != SET_ASIDE:
                written.append(records.select(F.lit(target).alias("table_name"), "record"))
    wh.versions.switch(folders)
    return reduce(DataFrame.unionAll, written)


def load_folders(wh: Warehouse) -> dict[str, str]:
    """The folder of each target table's valid load files."""
    _, folders = wh.versions.current()
    return {name.removeprefix("load_files/"): path for name, path in folders.items() if name.startswith("load_files/")}
