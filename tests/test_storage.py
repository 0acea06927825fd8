"""Jobs keep their state on any storage that Spark addresses, and follow inputs that change."""

import os

import pytest
from pyspark.sql import functions as F

from tradewind.functions import frames
from tradewind.operators.currency import conversion_hops
from tradewind.operators.frame_audit import with_reason
from tradewind.plans import detail_jobs, topic_jobs
from tradewind.sources import storage
from tradewind.sources.sinks import current_partitions, has_partitions
from tradewind.workspace import settings


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_small_files_by_path_and_uri(spark, scratch, scheme):
    marker = f"{scheme}{scratch}/deep/marker.json"
    assert storage.read_text(marker) is None
    storage.write_text(marker, "é1")
    storage.write_text(marker, "é2")
    assert storage.read_text(marker) == "é2"
    assert storage.is_file(marker) and storage.exists(f"{scheme}{scratch}/deep")
    spark.range(3).withColumn("day", F.col("id")).write.partitionBy("day").parquet(f"{scheme}{scratch}/table")
    assert has_partitions(f"{scheme}{scratch}/table", "day") and not has_partitions(f"{scheme}{scratch}/none", "day")


def test_a_line_is_exactly_one_json_value(spark):
    cases = {
        '{"a":1}': True, ' {"a":1} ': True, "1": True, "null": True, '"x"': True, "[1,2]": True,
        '{"a":1}{"b":2}': False, "[1] [2]": False, '{"a":1} x}': False, '{"a":1},"b":2': False, '{"a":1}],["x"': False, "": False, '{"a":': False,
    }  # made up for the test
    lines = spark.createDataFrame([(c,) for c in cases], "value string")
    found = lines.select("value", frames.is_complete_json(frames.parse("value")).alias("ok")).collect()
    assert {r.value: r.ok for r in found} == cases


def test_frames_may_repeat_a_key_or_hold_any_text(spark):
    cases = {
        '{"data":null,"type":"a","type":"b"}': None, '{"data":[{"p":"x","p":1}],"type":"end-of-landed-line"}': None,
        '{"data":[{"p":1,"p":"x"}],"type":null}': "bad_type", '{"data":null}': "missing_type",
    }  # made up for the test
    lines = spark.createDataFrame([(c,) for c in cases], "value string")
    assert {r.value: r.reason for r in with_reason(lines).select("value", "reason").collect()} == cases


def test_written_partitions_follow_a_shrinking_table(spark, sf001, scratch):
    for name, job, day in (("detail_history", detail_jobs.partition_detail_by_day, "trade_timestamp"), ("topic_records", topic_jobs.archive_topic_by_hour, "timestamp")):
        table = os.path.join(scratch, f"{name}.parquet")
        rows = spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).orderBy(day).limit(50)
        later = rows.withColumn(day, F.timestamp_add("DAY", F.lit(3), day))
        if name == "detail_history":
            later = later.withColumns({"uuid": F.concat("uuid", F.lit("x")), "batch_id": F.col("batch_id") + 10**6})
        else:
            later = later.withColumn("offset", F.col("offset") + 10**6)
        rows.unionByName(later).write.parquet(table)
        assert job(spark, scratch).count() == 100
        rows.checkpoint().write.mode("overwrite").parquet(table)
        assert job(spark, scratch).count() == 50


def test_hops_have_no_limit_of_their_own(spark):
    chain = ["USD", *(f"C{i:02d}" for i in range(9))]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a string, b string")
    assert {r.currency: r.hops for r in conversion_hops(edges).collect()} == {c: i for i, c in enumerate(chain)}


def test_clean_copy_follows_a_growing_table(spark, sf001, scratch):
    table = os.path.join(scratch, "detail_history.parquet")
    history = spark.read.parquet(os.path.join(sf001, "detail_history.parquet"))
    half = history.approxQuantile("batch_id", [0.5], 0.01)[0]

    def cleaned():
        return detail_jobs.dedupe_replayed_batches(spark, scratch).select("uuid").count(), detail_jobs._clean(spark, scratch).count()

    history.where(F.col("batch_id") <= half).write.parquet(table)
    before, expected = cleaned()
    assert before == expected
    history.where(F.col("batch_id") > half).write.mode("append").parquet(table)
    after, expected = cleaned()
    assert after == expected > before


def test_clean_copy_keeps_trades_without_a_batch(spark, sf001, scratch):
    table = os.path.join(scratch, "detail_history.parquet")
    few = spark.read.parquet(os.path.join(sf001, "detail_history.parquet")).limit(20)
    few.withColumn("batch_id", F.when(F.col("price") > few.agg(F.median("price")).first()[0], F.col("batch_id"))).write.parquet(table)
    without = spark.read.parquet(table).where("batch_id is null")
    for _ in range(2):  # the second run finds the block unchanged
        kept = detail_jobs.dedupe_replayed_batches(spark, scratch).where("batch_id is null")
        assert {r.uuid for r in kept.collect()} == {r.uuid for r in without.collect()} != set()


def test_rows_of_a_large_partition_are_not_gathered(spark, scratch):
    rows = spark.range(100).withColumn("day", F.when(F.col("id") < 98, F.lit(1)).when(F.col("id") < 99, F.lit(2)))
    rows.write.partitionBy("day").parquet(f"{scratch}/days")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as if the tables were too large for it
        present = current_partitions(spark.read.parquet(f"{scratch}/days"), rows.where("id <> 98"), ["day"])
        plan = present._jdf.queryExecution().executedPlan().toString()
        assert present.count() == 99
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
