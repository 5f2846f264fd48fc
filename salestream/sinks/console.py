"""Console output for watching a running job.

Rows are printed by the tasks that hold them, one line each, so nothing is
gathered on the Spark driver; in local mode the lines appear on the console
of the running process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def format_row(row) -> str:
    """One console line: the row's fields separated by ``|``, nulls empty."""
    return "|".join("" if v is None else str(v) for v in row)


def _print_partition(rows) -> None:
    for row in rows:
        print(format_row(row))


def print_rows(df: DataFrame) -> None:
    """Print every row of ``df``, fields separated by ``|``."""
    df.foreachPartition(_print_partition)


def start_console_stream(df: DataFrame, checkpoint: str, trigger: dict | None = None):
    """Print each row of a streaming DataFrame as its micro-batch is processed."""
    return (
        df.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: print_rows(batch))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
