"""A keyed current-state table on plain Parquet, updated by upserts.

Rows are spread over ``buckets`` partitions by a hash of the key. An upsert
reads only the buckets its changes touch, keeps per key the row with the
highest version (the stored row wins a tie, so re-applying a batch changes
nothing), writes the merged buckets to a staging folder and swaps them in
with dynamic partition overwrite. The result depends neither on the order of
upserts nor on repeats.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tradewind.sources import storage
from tradewind.sources.sinks import has_partitions


class KeyedStateTable:
    def __init__(self, path: str, key: list[str], version: str, buckets: int = 64):
        self.path = path
        self.key = key
        self.version = version
        self.buckets = buckets
        self.staging = path.rstrip("/") + "_staging"

    def _bucket(self):
        return F.pmod(F.xxhash64(*[F.col(c) for c in self.key]), F.lit(self.buckets)).cast("int")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        full = StructType(list(schema.fields)).add("_bucket", IntegerType())
        if not has_partitions(self.path, "_bucket"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(full).parquet(self.path).drop("_bucket")

    def _check_layout(self) -> None:
        """Record the bucket count on first write; refuse to mix layouts later."""
        marker = self.path.rstrip("/") + "_layout.json"
        layout = storage.read_text(marker)
        if layout is not None:
            stored = json.loads(layout)["buckets"]
            if stored != self.buckets:
                raise ValueError(f"state table at {self.path} uses {stored} buckets, not {self.buckets}")
            return
        storage.write_text(marker, json.dumps({"buckets": self.buckets, "key": self.key, "version": self.version}))

    def upsert(self, spark: SparkSession, changes: DataFrame) -> None:
        self._check_layout()
        cols = changes.columns
        incoming = changes.withColumn("_bucket", self._bucket()).withColumn("_stored", F.lit(0))
        if has_partitions(self.path, "_bucket"):
            touched = incoming.select("_bucket").distinct()
            schema = StructType(list(changes.schema.fields)).add("_bucket", IntegerType())
            current = (
                spark.read.schema(schema).parquet(self.path)
                .join(touched, "_bucket", "left_semi")
                .withColumn("_stored", F.lit(1))
            )
            incoming = incoming.unionByName(current)
        order = F.struct(F.col(self.version), F.col("_stored"), *[F.col(c) for c in cols if c not in self.key and c != self.version])
        merged = incoming.groupBy("_bucket", *self.key).agg(F.max_by(F.struct(*[c for c in cols if c not in self.key]), order).alias("_r"))
        out = merged.select(*self.key, "_r.*", "_bucket").select(*cols, "_bucket")
        staging = os.path.join(self.staging, uuid.uuid4().hex)
        out.write.parquet(staging)
        staged = spark.read.schema(out.schema).parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket")
            .parquet(self.path)
        )
