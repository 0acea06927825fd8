"""Repairs and audits of a streaming run against plain Python over the same small tables."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tradewind.operators.detail_repair import repaired_detail
from tradewind.operators.price_board import board_history
from tradewind.schemas import DETAIL, DETAIL_TRADE_COLUMNS, SUMMARY
from tradewind.sources.batch_table import BatchTable, compaction_audit


@pytest.fixture(scope="module")
def run(data_root):
    return os.path.join(data_root, "sf0.001")


def _trades(rows):
    return Counter(tuple(r[c] for c in DETAIL_TRADE_COLUMNS) for r in rows)


def test_repair_of_large_groups_and_of_a_sound_table(spark):
    def rows(n, price, batch):
        return spark.range(n).select(
            F.lit(None).cast("string").alias("trade_conditions"), F.lit(price).alias("price"), F.lit("A").alias("symbol"), F.lit(None).cast("timestamp").alias("trade_timestamp"),
            F.lit(1.0).alias("volume"), F.expr("uuid()").alias("uuid"), F.current_timestamp().alias("ingest_timestamp"), F.lit(batch).cast("bigint").alias("batch_id"),
        )

    detail = rows(30_000, 1.0, 1).unionByName(rows(10, 2.0, 2)).unionByName(rows(5, 3.0, 7)).checkpoint()
    sent = rows(12_345, 1.0, 0).unionByName(rows(25_010, 2.0, 0)).unionByName(rows(1, None, 0))
    table, report = repaired_detail(detail, sent)
    table = table.checkpoint()
    assert {(r.price, r.restored, r["count"]) for r in table.groupBy("price", "restored").count().collect()} == {
        (1.0, False, 12_345), (2.0, False, 10), (2.0, True, 25_000), (None, True, 1),
    }
    assert tuple(report.first()) == (25_001, 17_655 + 5)
    assert table.where("restored").select("batch_id").distinct().collect()[0][0] == 8
    again, nothing = repaired_detail(table.drop("restored"), sent)
    assert tuple(nothing.first()) == (0, 0) and again.where("restored").isEmpty()
    assert again.select("uuid").exceptAll(table.select("uuid")).isEmpty()


REVISION = "batch_id bigint, symbol string, trade_timestamp timestamp, price_volume_multiply double"


def test_board_shows_only_what_was_known(spark, sf001):
    detail = spark.read.parquet(os.path.join(sf001, "detail_history.parquet"))
    expected, board = [], {}
    known = [r for r in detail.collect() if r.symbol is not None and r.trade_timestamp is not None and r.price is not None]
    arrivals = defaultdict(list)
    for r in known:
        arrivals[r.ingest_timestamp, r.symbol].append((r.trade_timestamp, r.price))
    for (at, symbol), trades in sorted(arrivals.items()):
        best = max(trades)
        if symbol not in board or best > board[symbol][1]:
            if symbol in board:
                expected.append((symbol, board[symbol][0], at, *board[symbol][1]))
            board[symbol] = (at, best)
    expected += [(symbol, at, None, *best) for symbol, (at, best) in board.items()]
    assert Counter(tuple(r) for r in board_history(detail).collect()) == Counter(expected)


def _batches(spark, numbers, price):
    rows = [(None, price, f"S{i}", None, 1.0, f"{b}-{i}-{price}", None, b) for b in numbers for i in range(b % 3 + 1)]
    return spark.createDataFrame(rows, DETAIL).coalesce(1)


def _prices(table):
    return {b: {r.price for r in rows} for b, rows in _by_batch(table).items()}


def _by_batch(table):
    found = defaultdict(list)
    for r in table.read().collect():
        found[r.batch_id].append(r)
    return found


def test_compaction_keeps_every_batch_replaceable(spark, scratch):
    table = BatchTable(spark, scratch, DETAIL)
    assert table.read().isEmpty()
    table.compact()
    for first in (0, 5):
        table.write(_batches(spark, range(first, first + 5), 1.0))
    before, earlier_reader = _by_batch(table), table.read()
    table.compact()
    after = _by_batch(table)
    assert {b: sorted(r.uuid for r in rows) for b, rows in before.items()} == {b: sorted(r.uuid for r in rows) for b, rows in after.items()}
    assert len({r.data_file for b, rows in after.items() if b < 9 for r in rows}) == 1
    assert {r.data_file for r in after[9]} == {r.data_file for r in before[9]}
    audit = {r.batch_id: tuple(r)[1:] for r in compaction_audit(earlier_reader, table.read()).collect()}
    assert audit[None] == (19, 19, 10, 2) and audit[4] == (2, 2, 1, 1)

    table(_batches(spark, [4], 2.0), 4)  # retries of a merged and of the open batch
    table(_batches(spark, [9], 2.0), 9)
    table(_batches(spark, [12], 2.0), 12)
    expected = {b: {2.0 if b in (4, 9, 12) else 1.0} for b in [*range(10), 12]}
    assert _prices(table) == expected
    table.compact()
    table.compact()
    assert _prices(table) == expected and sum(len(r) for r in _by_batch(table).values()) == 20
    table(_batches(spark, [4], 3.0), 4)
    assert _prices(table) == expected | {4: {3.0}}
    assert earlier_reader.count() == 19
