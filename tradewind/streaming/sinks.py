"""foreachBatch writers that make micro-batch appends idempotent.

Each micro-batch is written into its own ``batch_id=<n>`` partition with
dynamic partition overwrite. If a batch fails after writing and Spark replays
it (the commit log was not written), the replay replaces that partition, so
the table never holds a batch twice. Many small partitions accumulate; a
periodic compaction rewrites closed partitions into larger files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class BatchPartitionWriter:
    """Write each micro-batch to ``path`` under ``batch_id=<n>``, replacing an earlier attempt."""

    def __init__(self, path: str, columns: list[str], after_write: Callable[[int], None] | None = None, fmt: str = "parquet"):
        self.path = path
        self.columns = columns
        self.after_write = after_write
        self.fmt = fmt

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = df.select(*self.columns).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .format(self.fmt)
            .save(self.path)
        )
        if self.after_write is not None:
            self.after_write(batch_id)


class CatalogTableWriter:
    """Write each micro-batch into the catalog table ``name``, replacing an earlier attempt.

    The table must be partitioned by ``batch_id``, its last column.
    """

    def __init__(self, name: str):
        self.name = name

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession  # the query's own session: this setting reaches no other
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        columns = [c for c in spark.table(self.name).columns if c != "batch_id"]
        df.select(*columns, F.lit(batch_id).cast("bigint").alias("batch_id")).write.insertInto(self.name, overwrite=True)
