"""Landing on the topic, whatever write a run is stopped at, and the whole application over landed files."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tradewind.plans import frame_jobs
from tradewind.sources.landing import TopicLanding


class Stopped(Exception):
    pass


def _stop_after(step, times=1):
    left = [times]

    def reached(name):
        if name == step:
            left[0] -= 1
            if not left[0]:
                raise Stopped(name)

    return reached


def _batch(spark, first, n):
    return spark.range(first, first + n, numPartitions=3).select("id", F.encode(F.col("id").cast("string"), "utf-8").alias("value"))


@pytest.mark.parametrize("step, times", [("staged", 1), ("logged", 1), ("moved", 1), ("moved", 2)])
def test_each_record_lands_once_after_a_stop(spark, scratch, step, times):
    path = os.path.join(scratch, "topic")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files a batch
    TopicLanding(spark, path, "t", 2).land(0, _batch(spark, 0, 40), ["id"])
    with pytest.raises(Stopped):
        TopicLanding(spark, path, "t", 2, _stop_after(step, times)).land(1, _batch(spark, 40, 60), ["id"])
    seen = {r.value for r in spark.read.parquet(path).collect()}
    TopicLanding(spark, path, "t", 2).land(1, _batch(spark, 40, 60), ["id"])
    TopicLanding(spark, path, "t", 2).land(1, _batch(spark, 40, 60), ["id"])
    records = spark.read.parquet(path).collect()
    assert Counter(r.value for r in records) == Counter(str(i).encode() for i in range(100)) and seen <= {r.value for r in records}
    for partition in (0, 1):
        places = sorted((r.offset, r.id) for r in records if r.partition == partition)
        assert [o for o, _ in places] == list(range(len(places)))
        assert [i for _, i in places] == sorted(i for _, i in places)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_stopped_landing_of_frames_is_completed(spark, sf001, scratch):
    frames = spark.read.parquet(os.path.join(sf001, "feed_frames.parquet"))
    table = os.path.join(scratch, "feed_frames.parquet")
    frames.where("frame_no % 2 = 0").write.parquet(table)
    topic = os.path.join(scratch, "topic")
    with pytest.raises(Stopped):
        frame_jobs.land_frames_to_topic(spark, scratch, topic, _stop_after("logged"))
    frames.where("frame_no % 2 = 1").write.mode("append").parquet(table)
    landed = frame_jobs.land_frames_to_topic(spark, scratch, topic)
    accepted = frames.count() - frame_jobs.reject_bad_frames(spark, sf001).count()
    offsets = [r.offset for r in spark.read.parquet(topic).collect()]
    assert landed.count() == landed.select("frame_no").distinct().count() == accepted
    assert sorted(offsets) == list(range(accepted))


def _as_rows(df):
    return Counter(tuple(r) for r in df.select("trade_conditions", "price", "symbol", "trade_timestamp", "volume").collect())


def _made_up_frames(spark, n):
    """Trade frames made up for these tests; every tenth line is broken on purpose."""
    frame = F.format_string('{"data":[{"c":null,"p":1.5,"s":"A","t":%d,"v":2.0}],"type":"trade"}', "id")
    return spark.range(n, numPartitions=3).select("id", F.lit("made-up").alias("source_file"), F.when(F.col("id") % 10 == 0, "{broken").otherwise(frame).alias("value"))
