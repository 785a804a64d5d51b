"""Warehouse tables on shared storage.

A :class:`Warehouse` is a folder of Parquet tables registered in the session
catalog under one database:

* ``staging_transactions`` -- current operations, partitioned by the calendar
  day of ``transaction_dt`` so that a mart refresh reads only its days;
* ``staging_currencies`` -- raw rate versions;
* ``staging_currency_rates_current`` -- the current rate per grain;
* ``dwh_global_metrics`` -- the daily mart, partitioned by month of
  ``date_update``;
* ``processed_batches`` -- the delivery batches already merged into staging;
* ``days_to_refresh`` -- days whose staged rows changed since their mart rows
  were computed;
* ``rejected_lines`` -- landed lines that the last load set aside, with reasons;
* ``statement_reconciliation`` -- the partner bank's bookings against staged
  card purchases, and ``rejected_statements``, the records left out of it;
* ``day_checks`` -- check counts per staged day, kept by the delivery stream;
* ``operation_stats`` -- what the checks and the profile need of each staged
  day, with the version of the day that it was taken from;
* ``closing_ledger`` -- what each month-end closing booked;
* ``run_checks`` -- check results of each scheduled day's run;
* ``backfilled_months`` -- months that an unfinished backfill has done;
* ``quality_checks`` and ``data_profile`` -- results of the last run, by name.

Any session can attach the same folder (``Warehouse(spark, root)``), so a
load job and a build job may run in different processes.

A table that is replaced wholly is written to a new folder, and one record
then switches it, together with the other tables replaced in the same step
(:mod:`~fxledger.sources.table_versions`).  A stop at any point leaves all old
tables or all new ones.  Replaced days are written in place through Spark's
file commit protocol; running the job again completes them.  Folders replaced
by the run that wrote them go when it ends; those of earlier runs stay, since
other sessions may still read them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.sources.table_versions import TableVersions

_DDL = {
    "staging_transactions": (
        "operation_id STRING, account_number_from STRING, currency_code INT, country STRING, "
        "status STRING, transaction_type STRING, amount DECIMAL(18,4), "
        "transaction_dt TIMESTAMP_NTZ, batch_id BIGINT, loaded_at TIMESTAMP_NTZ, "
        "transaction_date DATE",
        "transaction_date",
    ),
    "staging_currencies": (
        "source_row_number BIGINT, source_file STRING, currency_code INT, "
        "currency_code_with INT, date_update DATE, currency_with_div DECIMAL(18,8), "
        "rate_updated_at TIMESTAMP_NTZ",
        None,
    ),
    "staging_currency_rates_current": (
        "source_row_number BIGINT, currency_code INT, currency_code_with INT, "
        "date_update DATE, currency_with_div DECIMAL(18,8), rate_updated_at TIMESTAMP_NTZ",
        None,
    ),
    "dwh_global_metrics": (
        "date_update DATE, currency_from INT, amount_total DECIMAL(18,4), "
        "amount_usd_total DECIMAL(18,4), transaction_count BIGINT, month DATE",
        "month",
    ),
    "processed_batches": ("batch_id BIGINT, loaded_at TIMESTAMP_NTZ", None),
    "days_to_refresh": ("day DATE", None),
    "rejected_lines": ("feed STRING, file_name STRING, line_no BIGINT, reason STRING", None),
    "rejected_statements": ("file_name STRING, line_no BIGINT, reason STRING", None),
    "statement_reconciliation": (
        "operation_id STRING, currency_code INT, bookings BIGINT, bank_amount DECIMAL(38,4), "
        "warehouse_amount DECIMAL(18,4), outcome STRING",
        None,
    ),
    "day_checks": ("transaction_date DATE, missing_operation_ids BIGINT, negative_amounts BIGINT", None),
    "operation_stats": (
        "currency_code INT, day DATE, blank_id STRING, rows BIGINT, amount DECIMAL(28,4), "
        "missing_ids BIGINT, keyed_ids BIGINT, negative BIGINT, version STRING",
        None,
    ),
    "closing_ledger": (
        "posting_month DATE, operation_month DATE, currency_code INT, operations BIGINT, "
        "amount_total DECIMAL(38,4), amount_usd_total DECIMAL(38,4)",
        None,
    ),
    "run_checks": (
        "logical_date DATE, check_name STRING, failure_count BIGINT, refreshed_rows BIGINT, mart_rows BIGINT, run_failed BOOLEAN",
        None,
    ),
    "backfilled_months": ("first_day DATE, last_day DATE, month DATE", None),
    "quality_checks": ("check_name STRING, failure_count BIGINT", None),
    "data_profile": ("metric_name STRING, metric_value STRING", None),
}

# Day column of each partitioned table and how days map to partitions.  The
# staged transactions grow with the data, so they are split by day; the mart
# has one row per day and currency, so a month per partition keeps its files
# few, and a day range is replaced by rewriting the months it touches.
_DAY_COLUMN = {"staging_transactions": "transaction_date", "dwh_global_metrics": "date_update"}
_MONTHLY = {"dwh_global_metrics"}

TABLE_NAMES = (
    "staging_transactions",
    "staging_currencies",
    "staging_currency_rates_current",
    "dwh_global_metrics",
)


# Ids and account numbers are long strings of few different characters, which this stores in about half the space.
COMPRESSION = "zstd"

# An appended table with more files than this is written anew, in files of Spark's advisory partition size.
MOST_APPENDED_FILES = 50
# Rows kept in a replaced partition stay in as many files as they were in, unless these are more.
MOST_KEPT_FILES = 20


def _is_any(day: Column, days: set[date | None]) -> Column:
    """Whether ``day`` is one of ``days``, where ``None`` stands for no date; never NULL."""
    return F.when(day.isNull(), F.lit(None in days)).otherwise(day.isin([d for d in days if d is not None]))


class Warehouse:
    """The warehouse tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = "fxl_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self.versions = TableVersions(spark, self.root)
        self._number, self._folders = self.versions.current()
        self._new_folders: set[str] = set()
        self._ensure_schema()

    # -- layout -----------------------------------------------------------
    def _ensure_schema(self) -> None:
        """Create the database and tables if missing; attach existing data."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_catalog'"
        )
        for name, (columns, _) in _DDL.items():
            self._create(name, columns)
            if name in self._folders:
                self._point(name)

    def _folder(self, table: str) -> str:
        return self._folders.get(table, f"{self.root}/{table}")

    def _create(self, table: str, columns: str) -> None:
        _, partition = _DDL[table]
        options = f"OPTIONS (compression '{COMPRESSION}'{", partitionOverwriteMode 'dynamic'" if partition else ''}) "
        partitioned = f"PARTITIONED BY ({partition}) " if partition else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet "
            f"{options}{partitioned}LOCATION '{self._folder(table)}'"
        )
        if partition:
            self._recover_partitions(table)

    def _point(self, table: str) -> None:
        """Let the catalog's table read the folder that the valid record names."""
        _, partition = _DDL[table]
        if partition:
            # Registered partitions keep their old folders, so the external table is registered anew.
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.table(table).schema.fields)
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            self._create(table, columns)
        else:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{self._folder(table)}'")
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def _follow(self) -> None:
        """Turn to tables that another session has replaced since, before writing to them."""
        number, folders = self.versions.current()
        if number != self._number:
            moved = [t for t in _DDL if t in folders and folders[t] != self._folders.get(t)]
            self._number, self._folders = number, folders
            for table in moved:
                self._point(table)

    def _recover_partitions(self, table: str) -> None:
        """Register partitions already on storage (a new table has none yet)."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        except Exception as error:
            if "does not exist" not in str(error):
                raise

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    # -- reads ------------------------------------------------------------
    def mart(self) -> DataFrame:
        """The stored mart in its natural column order."""
        return self.table("dwh_global_metrics").select(
            "date_update", "currency_from", "amount_total", "amount_usd_total", "transaction_count"
        )

    def staged_operations(self) -> DataFrame:
        return self.table("staging_transactions").drop("transaction_date")

    def stored_partitions(self, table: str) -> set[date | None]:
        """Partition values on storage, ``None`` standing for the NULL partition."""
        values: set[date | None] = set(self.partition_days(table))
        if self._has_null_partition(table):
            values.add(None)
        return values

    def partition_days(self, table: str) -> list[date]:
        """Partition values of a day-partitioned table (bounded by the calendar)."""
        days = []
        for row in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
            value = row[0].split("=", 1)[1]
            if value != "__HIVE_DEFAULT_PARTITION__":
                days.append(date.fromisoformat(value))
        return days

    def partition_versions(self, table: str) -> dict[date | None, str]:
        """A digest of the file names of each stored partition, which changes whenever the partition is written.

        File names are never used twice, so it tells changed days from others
        whichever job wrote them.  The names are those that planning any scan
        of the table lists.
        """
        return {part: hashlib.sha1("/".join(sorted(files)).encode()).hexdigest() for part, files in self._partition_files(table).items()}

    def _partition_files(self, table: str) -> dict[date | None, list[str]]:
        names: dict[date | None, list[str]] = {}
        for path in self.table(table).inputFiles():
            folder, name = path.rsplit("/", 2)[1:]
            value = folder.split("=", 1)[1]
            names.setdefault(None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value), []).append(name)
        return names

    def row_count(self, table: str) -> int:
        """Rows of one of the four warehouse tables; other names are refused."""
        if table not in TABLE_NAMES:
            raise ValueError(f"{table!r} is none of the warehouse tables {', '.join(TABLE_NAMES)}")
        return self.table(table).count()

    # -- writes -----------------------------------------------------------
    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a table wholly; ``rows`` may be derived from it."""
        self.replace_together({table: rows})

    def replace_together(self, contents: dict[str, DataFrame]) -> None:
        """Replace several tables wholly, all in one step.

        Every table is written to a new folder before any is switched, so a
        failing row or a stop leaves them all as they were.
        """
        self._follow()
        folders = {}
        for table, rows in contents.items():
            _, partition = _DDL[table]
            if partition:
                rows = self.with_partition_column(table, rows).hint("rebalance", partition)
            typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.table(table).schema.fields]
            folders[table] = self.versions.new_folder(table)
            writer = rows.select(*typed).write.option("compression", COMPRESSION)
            (writer.partitionBy(partition) if partition else writer).parquet(folders[table])
        replaced = {self._folder(table) for table in contents}
        self._number, self._folders = self.versions.switch(folders)
        for table in contents:
            self._point(table)
        for folder in replaced & self._new_folders:
            self.versions.remove_at_end(folder)
        self._new_folders = self._new_folders - replaced | set(folders.values())

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to an unpartitioned table, whose number of files stays bounded however often this is done."""
        self._follow()
        if len(self.table(table).inputFiles()) >= MOST_APPENDED_FILES:
            self.replace(table, self.table(table).unionByName(rows.select(*self.columns(table))).hint("rebalance"))
        else:
            rows.select(*self.columns(table)).write.insertInto(self.name(table), overwrite=False)

    def clear_day(self, table: str, day: date | None) -> None:
        """Empty one partition, that of rows without a day included (an empty static-partition overwrite)."""
        _, partition = _DDL[table]
        data = [(f.name, f.dataType.simpleString()) for f in self.table(table).schema.fields
                if f.name != partition]
        nulls = ", ".join(f"CAST(NULL AS {t})" for _, t in data)
        aliases = ", ".join(f"c{i}" for i in range(len(data)))
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(table)} "
            f"PARTITION ({partition} = {f"DATE'{day.isoformat()}'" if day else 'NULL'}) "
            f"SELECT * FROM VALUES ({nulls}) AS v({aliases}) WHERE false"
        )

    def _has_null_partition(self, table: str) -> bool:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return any(r[0].endswith("=__HIVE_DEFAULT_PARTITION__") for r in rows)

    def _partition_of(self, table: str, day: date | None) -> date | None:
        if day is None or table not in _MONTHLY:
            return day
        return day.replace(day=1)

    def with_partition_column(self, table: str, rows: DataFrame) -> DataFrame:
        """Add the partition column derived from the table's day column."""
        _, partition = _DDL[table]
        day = F.col(_DAY_COLUMN[table])
        value = F.trunc(day, "month") if table in _MONTHLY else day
        return rows.withColumn(partition, value) if partition != _DAY_COLUMN[table] else rows

    def replace_days(
        self, table: str, rows: DataFrame, days: Iterable[date | None], check: bool = True, kept: DataFrame | None = None
    ) -> None:
        """Make ``rows``, and those ``kept`` of the table's own, the whole content of the given days.

        ``rows`` must lie within ``days``.  The partitions holding those days
        are rewritten by a dynamic partition overwrite: for a monthly table,
        the stored rows of the other days of each touched month are carried
        over.  Touched partitions left without rows are emptied.  Rerunning
        gives the same table.  The rows may be derived from the table they
        replace: a dynamic overwrite exchanges partitions only when all of its
        rows are written, so nothing is copied elsewhere first.

        ``kept`` is for tables split by day: stored rows of those days, which
        are read partition by partition and so need no shuffle to be written
        back.  Days in more than ``MOST_KEPT_FILES`` files are gathered anew.
        """
        self._follow()
        _, partition = _DDL[table]
        day_col = _DAY_COLUMN[table]
        days = set(days)
        parts = {self._partition_of(table, d) for d in days}
        content = self.with_partition_column(table, rows).select(*self.columns(table))
        stored_parts = self.stored_partitions(table)
        if not (parts & stored_parts):
            # Nothing stored in these partitions: nothing to carry over or to
            # empty, so the rows are written straight away.
            content.hint("rebalance", partition).write.insertInto(self.name(table), overwrite=True)
            self.spark.sql(f"REFRESH TABLE {self.name(table)}")
            return
        if table in _MONTHLY:
            stored = self.table(table)
            months = [p for p in parts if p is not None]
            others = stored.where(F.col(partition).isin(months)).where(
                ~F.col(day_col).isin([d for d in days if d is not None])
            )
            content = content.unionByName(others)
        elif check:
            day = F.col(day_col)
            refusal = F.concat(F.lit("rows fall outside the replaced days: "), F.coalesce(day.cast("string"), F.lit("no day")))
            content = content.withColumn(day_col, F.when(_is_any(day, days), day).otherwise(F.raise_error(refusal).cast("date")))
        before = self.partition_versions(table)
        if kept is None:
            content = content.hint("rebalance", partition)
        else:
            scattered = {part for part, files in self._partition_files(table).items() if len(files) > MOST_KEPT_FILES}
            kept, gathered = kept.select(*self.columns(table)), _is_any(F.col(partition), scattered & parts)
            if scattered & parts:
                content, kept = content.unionByName(kept.where(gathered)), kept.where(~gathered)
            content = content.hint("rebalance", partition).unionByName(kept)
        content.write.insertInto(self.name(table), overwrite=True)
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")
        after = self.partition_versions(table)
        for part in parts & stored_parts:
            if before.get(part) == after.get(part):
                self.clear_day(table, part)
        self.spark.sql(f"REFRESH TABLE {self.name(table)}")

    def add_columns(self, table: str, columns: dict[str, str]) -> list[str]:
        return add_missing_columns(self.spark, self.name(table), columns)


# Columns that older raw-rate tables lack: the file-order number and the
# issue time of each version.
RATE_VERSION_COLUMNS = {"source_row_number": "BIGINT", "rate_updated_at": "TIMESTAMP_NTZ"}


def add_missing_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> list[str]:
    """Additive schema migration of a stored table, in place.

    Adds the columns the table lacks (old rows read NULL); a table that has
    them all is left alone, so running it again changes nothing.  Returns
    the names added.
    """
    present = set(spark.table(table).columns)
    missing = [(n, t) for n, t in columns.items() if n not in present]
    if missing:
        ddl = ", ".join(f"{n} {t}" for n, t in missing)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({ddl})")
        spark.sql(f"REFRESH TABLE {table}")
    return [n for n, _ in missing]
