"""Replay removal, sketches, subscriptions and table writers against brute-force statements."""

import math
import os
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F
from tradewind.operators.replays import without_replays
from tradewind.plans import detail_jobs, topic_jobs

KEY = ["batch_id", "ingest_timestamp", "trade_conditions", "price", "symbol", "trade_timestamp", "volume"]


def _clean_python(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in KEY)].append(r["uuid"])
    sizes = defaultdict(set)
    for k, u in groups.items():
        sizes[k[0]].add(len(u))
    writes = {b: reduce(math.gcd, s) for b, s in sizes.items()}
    return Counter({k: len(u) // writes[k[0]] for k, u in groups.items()}), groups


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_replay_removal(spark, data_root, folder_name):
    detail = spark.read.parquet(os.path.join(data_root, folder_name, "detail_history.parquet"))
    rows = [r.asDict() for r in detail.collect()]
    expected, groups = _clean_python(rows)
    cleaned = without_replays(detail)
    got_rows = [r.asDict() for r in cleaned.collect()]
    assert Counter(tuple(r[c] for c in KEY) for r in got_rows) == +expected
    uuids = [r["uuid"] for r in got_rows]
    assert len(uuids) == len(set(uuids))
    for r in got_rows:
        assert r["uuid"] in groups[tuple(r[c] for c in KEY)]
    assert without_replays(cleaned).count() == cleaned.count()


def test_hot_group_of_copies(spark):
    # Made-up batch written twice: one group of 4,000 identical trades (spread over all salts) and a pair.
    rows = [("[]", 1.0, "A", None, 1.0, f"u{i:05d}", None, 9) for i in range(4000)]
    rows += [("[]", 2.0, "B", None, 1.0, "v1", None, 9), ("[]", 2.0, "B", None, 1.0, "v2", None, 9)]
    df = spark.createDataFrame(rows, "trade_conditions string, price double, symbol string, trade_timestamp timestamp, volume double, uuid string, ingest_timestamp timestamp, batch_id bigint")
    kept = without_replays(df)
    assert kept.filter("symbol = 'A'").count() == 2000 and kept.filter("symbol = 'B'").count() == 1
    assert kept.select("uuid").distinct().count() == 2001


def test_one_write_batches_unchanged(spark):
    # Made-up batches: batch 1 written once with an identical pair, batch 2 written twice.
    rows = [
        ("[]", 1.0, "A", None, 1.0, "u1", None, 1), ("[]", 1.0, "A", None, 1.0, "u2", None, 1), ("[]", 2.0, "A", None, 1.0, "u3", None, 1),
        ("[]", 1.0, "B", None, 1.0, "u4", None, 2), ("[]", 1.0, "B", None, 1.0, "u5", None, 2),
        (None, None, None, None, None, "u6", None, 2), (None, None, None, None, None, "u7", None, 2),
    ]
    df = spark.createDataFrame(rows, "trade_conditions string, price double, symbol string, trade_timestamp timestamp, volume double, uuid string, ingest_timestamp timestamp, batch_id bigint")
    got = sorted(r.uuid for r in without_replays(df).collect())
    # Batch 1 is kept whole; batch 2 keeps one row of each pair, either uuid.
    assert got[:3] == ["u1", "u2", "u3"] and len(got) == 5
    assert got[3] in ("u4", "u5") and got[4] in ("u6", "u7")


def test_approx_distinct_within_bound(spark, sf001):
    got = detail_jobs.approx_distinct_symbols_hourly(spark, sf001).collect()
    detail = spark.read.parquet(os.path.join(sf001, "detail_history.parquet"))
    exact = {r.h: r.n for r in detail.filter("trade_timestamp is not null").groupBy(F.date_trunc("hour", "trade_timestamp").alias("h")).agg(F.countDistinct("symbol").alias("n")).collect()}
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.symbols_estimate - exact[r.hour]) <= 0.05 * exact[r.hour]


def test_quantiles_acceptable(spark, sf001):
    clean = without_replays(spark.read.parquet(os.path.join(sf001, "detail_history.parquet")))
    prices = defaultdict(list)
    for r in clean.filter("symbol is not null and price is not null").select("symbol", "price").collect():
        prices[r.symbol].append(r.price)
    got = detail_jobs.approx_price_quantiles(spark, sf001).collect()
    assert len(got) == len(prices)
    for r in got:
        ps = prices[r.symbol]
        n = len(ps)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert v in ps
            assert sum(p < v for p in ps) <= (q + 0.01) * n
            assert sum(p > v for p in ps) <= (1 - q + 0.01) * n


def test_heavy_hitters_bounds(spark, sf001):
    detail = spark.read.parquet(os.path.join(sf001, "detail_history.parquet")).filter("symbol is not null and trade_timestamp is not null")
    counts = defaultdict(Counter)
    for r in detail.select(F.date_trunc("hour", "trade_timestamp").alias("h"), "symbol").collect():
        counts[r.h][r.symbol] += 1
    got = {(r.hour, r.symbol): r for r in detail_jobs.heavy_hitter_symbols(spark, sf001).collect()}
    for h, c in counts.items():
        total = sum(c.values())
        for s, n in c.items():
            if n >= 0.01 * total:
                assert (h, s) in got
            if n < 0.009 * total:
                assert (h, s) not in got
            if (h, s) in got:
                assert got[(h, s)].hour_rows == total
                assert abs(got[(h, s)].count_estimate - n) <= 0.001 * total


def test_writers_are_idempotent(spark, sf001):
    first = topic_jobs.archive_topic_by_hour(spark, sf001).count()
    again = topic_jobs.archive_topic_by_hour(spark, sf001)
    assert again.count() == first == again.select("topic", "partition", "offset").distinct().count()
    a = detail_jobs.partition_detail_by_day(spark, sf001).count()
    b = detail_jobs.partition_detail_by_day(spark, sf001)
    assert b.count() == a == without_replays(spark.read.parquet(os.path.join(sf001, "detail_history.parquet"))).count()
    assert b.select("uuid").distinct().count() == a
    c = detail_jobs.dedupe_replayed_batches(spark, sf001).count()
    assert detail_jobs.dedupe_replayed_batches(spark, sf001).count() == c == a


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_summary_state_upserts(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    revs = spark.read.parquet(os.path.join(folder, "summary_revisions.parquet")).collect()
    best = {}
    for r in revs:
        k = (r.symbol, r.trade_timestamp)
        if k not in best or r.batch_id > best[k][0]:
            best[k] = (r.batch_id, r.price_volume_multiply, r.ingest_timestamp)
    uuids = defaultdict(set)
    for r in revs:
        uuids[(r.symbol, r.trade_timestamp, r.batch_id)].add(r.uuid)
    got = detail_jobs.summary_upsert_state(spark, folder).collect()
    assert len(got) == len(best)
    for r in got:
        k = (r.symbol, r.trade_timestamp)
        b, v, ing = best[k]
        assert r.batch_id == b and r.ingest_timestamp == ing
        assert (r.price_volume_multiply is None and v is None) or r.price_volume_multiply == v
        assert r.uuid in uuids[(r.symbol, r.trade_timestamp, b)]
    again = detail_jobs.summary_upsert_state(spark, folder).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def test_heavy_hitter_at_exactly_one_percent(spark):
    import datetime as dt

    from tradewind.operators.sketches import heavy_hitter_symbols

    # Made-up hour: 3 of 300 rows (exactly 1 %) for symbol A, 2 for B.
    ts = dt.datetime(2026, 3, 2, 10, 0, 0)
    rows = [("A",)] * 3 + [("B",)] * 2 + [("C",)] * 295
    df = spark.createDataFrame([(s, ts) for (s,) in rows], "symbol string, trade_timestamp timestamp")
    got = {r.symbol for r in heavy_hitter_symbols(df).collect()}
    assert "A" in got and "B" not in got and "C" in got


def test_table_without_replays_passes_through(spark):
    # Made-up batches, each written once (a genuine identical pair beside a single trade in batch 1).
    rows = [("[]", 1.0, "A", None, 1.0, "u1", None, 1), ("[]", 1.0, "A", None, 1.0, "u2", None, 1), ("[]", 3.0, "A", None, 1.0, "u4", None, 1), (None, None, None, None, None, "u3", None, 2)]
    df = spark.createDataFrame(rows, "trade_conditions string, price double, symbol string, trade_timestamp timestamp, volume double, uuid string, ingest_timestamp timestamp, batch_id bigint")
    assert sorted(r.uuid for r in without_replays(df).collect()) == ["u1", "u2", "u3", "u4"]
