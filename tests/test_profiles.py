"""Symbol clusters, anomaly scores and volume forecasts against brute-force statements."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

from tradewind.operators.profiles import FLAT_SPREAD, trade_anomaly_scores
from tradewind.operators.replays import without_replays
from tradewind.plans import detail_jobs


def _clean_rows(spark, folder):
    return without_replays(spark.read.parquet(os.path.join(folder, "detail_history.parquet"))).collect()


def _minute(ts):
    return int(ts.timestamp()) // 60


def test_anomaly_scores_match_brute_force(spark, sf001):
    rows = [r for r in _clean_rows(spark, sf001) if r.symbol is not None and r.trade_timestamp is not None and r.price is not None and r.price > 0]
    by_minute = defaultdict(list)
    for r in rows:
        by_minute[(r.symbol, _minute(r.trade_timestamp))].append(r)
    got = {}
    for r in detail_jobs.trade_anomaly_scores(spark, sf001).collect():
        got.setdefault((r.symbol, r.trade_timestamp, r.price, r.volume, r.batch_id), []).append(r)
    assert sum(len(v) for v in got.values()) == len(rows)
    checked = 0
    for r in rows[:3000]:
        m = _minute(r.trade_timestamp)
        hist = [h.price for k in range(m - 15, m) for h in by_minute.get((r.symbol, k), [])]
        g = got[(r.symbol, r.trade_timestamp, r.price, r.volume, r.batch_id)][0]
        assert g.history == len(hist)
        if len(hist) >= 5:
            logs = [math.log(p) for p in hist]
            mean = sum(logs) / len(logs)
            var = sum(x * x for x in logs) / len(logs) - mean * mean
            if var > 1e-12:
                z = (math.log(r.price) - mean) / math.sqrt(var)
                assert math.isclose(g.price_z, z, rel_tol=1e-6, abs_tol=1e-6)
                checked += 1
    assert checked > 0


def test_a_move_after_constant_prices_has_a_score(spark):
    start = datetime(2026, 3, 2, 12)
    prices = [100.1] * 40 + [100.2]
    rows = [("A", start + timedelta(seconds=20 * i), p, 3.0, 1) for i, p in enumerate(prices)]
    scored = trade_anomaly_scores(spark.createDataFrame(rows, "symbol string, trade_timestamp timestamp, price double, volume double, batch_id long"))
    scores = [(r.history, r.price_z, r.size_z) for r in scored.orderBy("trade_timestamp").collect()]
    assert all(s[1:] == ((0.0, 0.0) if s[0] >= 5 else (None, None)) for s in scores[:-1])
    assert math.isclose(scores[-1][1], math.log(100.2 / 100.1) / FLAT_SPREAD, rel_tol=1e-9) and scores[-1][2] == 0


def test_volume_forecast_matches_brute_force(spark, sf001):
    vols = defaultdict(float)
    for r in _clean_rows(spark, sf001):
        if r.symbol is not None and r.trade_timestamp is not None and r.price is not None:
            vols[(r.symbol, int(r.trade_timestamp.timestamp()) // 3600)] += r.volume or 0.0
    per_symbol = defaultdict(dict)
    for (s, h), v in vols.items():
        per_symbol[s][h] = v
    got = {r.symbol: r for r in detail_jobs.volume_forecast(spark, sf001).collect()}
    assert set(got) == set(per_symbol)
    for s, hv in per_symbol.items():
        lo, hi = min(hv), max(hv)
        w = [(0.5 ** (hi - h), hv.get(h, 0.0)) for h in range(lo, hi + 1)]
        f = sum(a * b for a, b in w) / sum(a for a, _ in w)
        assert math.isclose(got[s].forecast_volume, f, rel_tol=1e-9, abs_tol=1e-9)
        assert got[s].history_hours == hi - lo + 1


def test_clusters_cover_symbols_once_and_repeat(spark, sf001):
    a = {r.symbol: r.cluster for r in detail_jobs.symbol_clusters(spark, sf001).collect()}
    b = {r.symbol: r.cluster for r in detail_jobs.symbol_clusters(spark, sf001).collect()}
    traded = {r.symbol for r in _clean_rows(spark, sf001) if r.symbol is not None and r.trade_timestamp is not None}
    assert set(a) == traded
    assert a == b
    assert 2 <= len(set(a.values())) <= 8
