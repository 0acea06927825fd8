"""The moving average over long runs, and which batches are searched for replays."""

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tradewind.operators.replays import possibly_replayed, without_replays
from tradewind.operators.signals import ewma_price

START = datetime(2026, 3, 2, 12)


def test_moving_average_runs_on_across_arrow_batches_and_hours(spark):
    prices = [100 + (i * 37 % 11) / 7 for i in range(500)]
    rows = [(s, START + timedelta(seconds=20 * i), p + k, 1.0, i) for k, s in enumerate("AB") for i, p in enumerate(prices)]
    trades = spark.createDataFrame(rows, "symbol string, trade_timestamp timestamp, price double, volume double, batch_id long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        found = {(r.symbol, r.seq): r.ewma for r in ewma_price(trades).collect()}
    finally:
        spark.conf.set(size, before)
    for k, symbol in enumerate("AB"):
        value = prices[0] + k
        for i, p in enumerate(prices):
            value = 0.1 * (p + k) + 0.9 * value if i else value
            assert math.isclose(found[symbol, i + 1], value, rel_tol=1e-12)
    assert len(found) == len(rows)


def test_only_batches_without_a_single_write_are_suspected(spark):
    batches = spark.range(300).select(F.lit(1).alias("batch_id"), "id").unionByName(spark.range(200).select(F.lit(2).alias("batch_id"), "id"))
    once = batches.select(
        F.col("batch_id").cast("long"), F.lit(START).alias("ingest_timestamp"), F.lit("c").alias("trade_conditions"), F.col("id").cast("double").alias("price"),
        F.lit("A").alias("symbol"), F.lit(START).alias("trade_timestamp"), F.lit(1.0).alias("volume"),
    )
    writes = once.withColumn("write", F.explode(F.sequence(F.lit(1), F.col("batch_id").cast("int"))))
    detail = writes.withColumn("uuid", F.concat_ws("-", "batch_id", "price", "write")).drop("write")
    assert [r.batch_id for r in possibly_replayed(detail).collect()] == [2]
    assert without_replays(detail).drop("uuid").exceptAll(once).isEmpty() and without_replays(detail).count() == 500
