"""Append records to a topic folder exactly once, whatever write a run is stopped at.

A batch of records is landed in three steps: its files, with their final
offsets, are written to a staging folder; an entry in the landing log then names
that folder and the next free offsets; last, the files move into the topic, each
by one rename. A run that repeats the batch completes an entry it finds and adds
nothing. Without an entry nothing of the batch was visible, and it starts over.

Readers never see a record twice. They may see some files of a batch before the
others. One run at a time may land records in a topic folder.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.numbering import with_positions
from tradewind.schemas import TOPIC
from tradewind.sources import storage
from tradewind.sources.topic import next_offsets


class TopicLanding:
    """Lands batches of ``value`` bytes as keyless records of ``topic`` in the folder ``path``.

    ``reached`` is called with the name of each step after it; a test can stop a run there.
    """

    def __init__(self, spark: SparkSession, path: str, topic: str, partitions: int = 1, reached: Callable[[str], None] = lambda step: None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.topic = topic
        self.partitions = partitions
        self.reached = reached
        self.log = f"{self.path}_landing"

    def _entries(self) -> list[str]:
        return sorted(n for n in storage.names(self.log) if n.endswith(".json"))

    def _entry(self, name: str) -> dict | None:
        stored = storage.read_text(f"{self.log}/{name}")
        return None if stored is None else json.loads(stored)

    def complete(self) -> None:
        """Finish the latest batch if its run was stopped while its files moved."""
        for name in self._entries()[-1:]:
            self._publish(self._entry(name))

    def _publish(self, entry: dict) -> None:
        for name in sorted(storage.names(entry["staged"])):
            if name.startswith("part-"):
                storage.move(f"{entry['staged']}/{name}", f"{self.path}/{name}")
                self.reached("moved")

    def _next_offsets(self) -> dict[int, int]:
        for name in self._entries()[-1:]:
            return {int(p): n for p, n in self._entry(name)["next"].items()}
        return {p: n for (topic, p), n in next_offsets(self.spark, self.path).items() if topic == self.topic}

    def land(self, batch: int, values: DataFrame, order: list[str]) -> None:
        """Land ``values``, a ``value`` column and others, as batch number ``batch``.

        Batches are numbered upwards, and a repeated batch must hold the same
        rows. Offsets follow ``order`` within each topic partition, from its next
        free offset and without gaps. The other columns are kept in the files
        beside the record's own.
        """
        name = f"{batch:012d}.json"
        self.complete()
        if self._entry(name) is not None:
            return
        free = self._next_offsets()
        starts = self.spark.createDataFrame([(p, free.get(p, 0)) for p in range(self.partitions)], "partition int, start bigint")
        spread = values.withColumn("partition", F.pmod(F.xxhash64(*order), F.lit(self.partitions)).cast("int"))
        numbered = with_positions(spread, ["partition"], order, "place").join(F.broadcast(starts), "partition")
        records = numbered.select(
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(self.topic).alias("topic"),
            "partition",
            (F.col("start") + F.col("place")).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
            *[c for c in values.columns if c != "value"],
        )
        staged = f"{self.log}/staged-{uuid.uuid4().hex}"
        records.write.parquet(staged)
        self.reached("staged")
        following = free | {p: n for (_, p), n in next_offsets(self.spark, staged).items()}
        entry = {"staged": staged, "next": following}
        storage.write_text(f"{self.log}/{name}", json.dumps(entry))
        self.reached("logged")
        self._publish(entry)

    @property
    def next_batch(self) -> int:
        """The number after that of the latest batch."""
        return max((int(os.path.splitext(n)[0]) + 1 for n in self._entries()), default=0)
