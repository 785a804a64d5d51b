"""Publishing warehouse tables to an external SQL database over JDBC.

Each table is written with Spark's JDBC writer: every task opens its own
connection and inserts its partition in batches, so the copy is parallel and
nothing passes through the driver.  ``overwrite`` with ``truncate`` keeps the
target table's definition and replaces its rows.  The JDBC driver of the
target database must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Iterable

from fxledger.sources.warehouse import TABLE_NAMES, Warehouse


def publish(
    wh: Warehouse,
    url: str,
    properties: dict[str, str],
    tables: Iterable[str] = TABLE_NAMES,
    schema: str | None = None,
    writers: int = 8,
    batch_size: int = 10_000,
) -> dict[str, int]:
    """Copy warehouse tables to ``url``; returns the rows sent per table.

    ``writers`` caps the number of concurrent connections the copy opens.
    """
    sent = {}
    for name in tables:
        df = wh.mart() if name == "dwh_global_metrics" else wh.table(name)
        if name == "staging_transactions":
            df = wh.staged_operations()
        target = f"{schema}.{name}" if schema else name
        (
            df.coalesce(writers)
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .jdbc(url, target, properties=properties)
        )
        sent[name] = df.count()
    return sent
