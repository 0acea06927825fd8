"""Landed text files, catalog setup and the semi-structured condition column."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tradewind.operators.frame_audit import reject_bad_frames
from tradewind.operators.trades import conditions_variant
from tradewind.sources.frames import read_frame_files, read_frame_stream
from tradewind.sources.sinks import create_namespace, create_table


def _land(spark, sf001, root):
    rows = spark.read.parquet(os.path.join(sf001, "feed_frames.parquet")).collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: r.frame_no):
        by_file.setdefault(r.source_file, []).append(r.value)
    for name, lines in by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return rows


def test_read_landed_text_files(spark, sf001, scratch):
    rows = _land(spark, sf001, scratch)
    lines = read_frame_files(spark, scratch)
    got = Counter((r.source_file.split(scratch.rstrip("/") + "/", 1)[1], r.value) for r in lines.collect())
    assert got == Counter((r.source_file, r.value) for r in rows)
    # The same rules apply to lines read from files.
    framed = lines.withColumn("frame_no", F.monotonically_increasing_id())
    expected = reject_bad_frames(spark.read.parquet(os.path.join(sf001, "feed_frames.parquet"))).count()
    assert reject_bad_frames(framed).count() == expected


def test_stream_landed_files(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    rows = _land(spark, sf001, landing)
    files = sorted({r.source_file for r in rows})
    q = (
        read_frame_stream(spark, os.path.join(landing, "landing", "frames", "*", "*"), max_files=5)
        .writeStream.format("memory").queryName("landed_lines")
        .option("checkpointLocation", os.path.join(scratch, "ck"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert spark.table("landed_lines").count() == len(rows)
    assert spark.table("landed_lines").select("source_file").distinct().count() == len(files)


def test_namespace_and_tables(spark, scratch):
    create_namespace(spark, "trades_test")
    assert spark.catalog.currentDatabase() == "trades_test"
    create_table(spark, "detail", "trade_conditions string, price double, symbol string, batch_id bigint", partition_by=["batch_id"])
    spark.sql("INSERT INTO detail VALUES ('[]', 1.0, 'A', 0)")
    create_table(spark, "detail", "trade_conditions string, price double, symbol string, batch_id bigint", partition_by=["batch_id"])
    assert spark.table("detail").count() == 1
    create_table(spark, "detail", "trade_conditions string, price double, symbol string, batch_id bigint", partition_by=["batch_id"], replace=True)
    assert spark.table("detail").count() == 0
    spark.catalog.setCurrentDatabase("default")


def test_conditions_variant_round_trips(spark, scratch):
    df = spark.createDataFrame([(["1", "12"],), ([],), (None,), ([None],)], "c array<string>")
    out = df.select(conditions_variant(F.col("c")).alias("v"))
    path = os.path.join(scratch, "v")
    out.write.parquet(path)
    back = [r.j for r in spark.read.parquet(path).select(F.to_json("v").alias("j")).collect()]
    assert sorted(back, key=repr) == sorted(['["1","12"]', "[]", None, "[null]"], key=repr)
