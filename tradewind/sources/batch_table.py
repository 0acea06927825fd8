"""A table written batch by batch that can be compacted while it is written and read.

A stream writes every micro-batch into a partition of its own, so a retried batch
replaces itself, and the table ends up as very many small files. Compaction merges
the files of closed batches and switches readers to the result in one step.

The table is a list of areas, oldest first: folders of merged files, and folders
in which each batch has its own partition. A batch's rows are those of the newest
area that holds the batch. So a batch that was merged can still be replaced alone,
by writing it to the newest area. Each state of the list is a new small file, and
readers follow the latest: they see all of a compaction or nothing of it. Files that
the latest list no longer needs are left in place for readers that started earlier.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.sources import storage
from tradewind.sources.sinks import overwrite_partitions
from tradewind.workspace import settings

FILE_BYTES = 128 << 20
#: By default Spark lists many small partitions with a task for each.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class BatchTable:
    """The table of ``schema``, which includes ``batch_id``, in the folder ``root``. Use it as a ``foreachBatch`` writer."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _areas(self) -> list[dict]:
        versions = sorted(n for n in storage.names(f"{self.root}/versions") if n.endswith(".json"))
        return json.loads(storage.read_text(f"{self.root}/versions/{versions[-1]}")) if versions else [{"path": "batches-first", "merged": False, "only": None}]

    def _publish(self, areas: list[dict]) -> None:
        following = len([n for n in storage.names(f"{self.root}/versions") if n.endswith(".json")])
        storage.write_text(f"{self.root}/versions/{following:012d}.json", json.dumps(areas))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self.write(rows.select(*[c for c in self.schema.names if c != "batch_id"], F.lit(batch_id).cast("bigint").alias("batch_id")))

    def write(self, rows: DataFrame) -> None:
        """Write whole batches; each replaces all earlier rows of its ``batch_id``. A batch without rows changes nothing."""
        path = f"{self.root}/{self._areas()[-1]['path']}"
        if storage.exists(path):
            overwrite_partitions(rows.select(*self.schema.names), path, ["batch_id"])
        else:  # nothing to replace, which saves a look at each partition
            rows.select(*self.schema.names).write.partitionBy("batch_id").parquet(path)

    def _own_batches(self, area: dict) -> list[int]:
        """Numbers of the batches that have a partition in ``area``, from the names of its folders."""
        if area["only"] is not None:
            return [area["only"]]
        return [int(n.removeprefix("batch_id=")) for n in storage.names(f"{self.root}/{area['path']}") if n.startswith("batch_id=")]

    def _area(self, area: dict) -> DataFrame | None:
        path = f"{self.root}/{area['path']}"
        if not storage.exists(path):
            return None
        reader = self.spark.read.schema(self.schema).option("basePath", path)
        with settings(self.spark, {LISTING_TASKS: str(self.spark.sparkContext.defaultParallelism)}):
            return reader.parquet(path if area["only"] is None else f"{path}/batch_id={area['only']}")

    def _rows(self, areas: list[dict]) -> DataFrame:
        found, newer = None, None
        for area in reversed(areas):
            rows = self._area(area)
            if rows is None:
                continue
            batches = rows.select("batch_id").distinct()
            rows = rows.select(*self.schema.names, F.col("_metadata.file_path").alias("data_file"), F.col("_metadata.file_size").alias("file_bytes"))
            if newer is not None:
                rows = rows.join(newer, "batch_id", "left_anti").select(*rows.columns)
            found = rows if found is None else found.unionByName(rows)
            newer = batches if newer is None else newer.unionByName(batches)
        return found if found is not None else self.spark.createDataFrame([], self.schema).withColumns({"data_file": F.lit(""), "file_bytes": F.lit(0).cast("bigint")})

    def read(self) -> DataFrame:
        """All rows, each once, with the file that holds it (``data_file``) and that file's size (``file_bytes``)."""
        return self._rows(self._areas())

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge the closed batches that still have files of their own: all but the one with the highest number.

        The table may be written meanwhile; one compaction runs at a time.
        """
        areas = self._areas()
        single = [a for a in areas if not a["merged"]]
        own = [b for a in single for b in self._own_batches(a)]
        latest = max(own, default=None)
        if latest is None or min(own) == latest:
            return
        tail = {"path": f"batches-{uuid.uuid4().hex}", "merged": False, "only": None}
        self._publish([*areas, tail])  # from now on batches are written to an area that is not merged here
        merged = {"path": f"merged-{uuid.uuid4().hex}", "merged": True, "only": None}
        size = sum(storage.size(f"{self.root}/{a['path']}") for a in single)
        rows = self._rows(single).where(F.col("batch_id") < latest).select(*self.schema.names)
        files = max(1, math.ceil(size / file_bytes))
        spread = F.xxhash64(*[c for c in self.schema.names if c != "batch_id"])  # a large batch may fill several files
        rows.repartitionByRange(files, F.col("batch_id"), spread).sortWithinPartitions("batch_id").write.parquet(f"{self.root}/{merged['path']}")
        still_open = [a | {"only": latest} for a in single if latest in self._own_batches(a)]
        self._publish([*[a for a in areas if a["merged"]], merged, *still_open, tail])


def compaction_audit(before: DataFrame, after: DataFrame, small_bytes: int = FILE_BYTES) -> DataFrame:
    """Rows and small files per batch, and for the whole table (``batch_id`` null), in two states read from a ``BatchTable``."""

    def counts(rows: DataFrame, when: str) -> DataFrame:
        small = F.countDistinct(F.when(F.col("file_bytes") < small_bytes, F.col("data_file")))
        return rows.rollup("batch_id").agg(F.count(F.lit(1)).alias(f"rows_{when}"), small.alias(f"small_files_{when}"))

    first, second = counts(before, "before"), counts(after, "after").withColumnRenamed("batch_id", "_batch_id")
    joined = first.join(second, first["batch_id"].eqNullSafe(second["_batch_id"]), "full_outer")
    numbers = ["rows_before", "rows_after", "small_files_before", "small_files_after"]
    return joined.select(F.coalesce("batch_id", "_batch_id").alias("batch_id"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
