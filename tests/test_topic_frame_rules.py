"""Topic and frame jobs against plain-Python statements over the same tables."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from tradewind.plans import frame_jobs

import frame_rules

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _us(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def _records(spark, folder):
    return spark.read.parquet(os.path.join(folder, "topic_records.parquet")).collect()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _parsed(text):
    try:
        return frame_rules.parse(text)
    except ValueError:
        return frame_rules  # marker for a broken line


def test_frame_file_health_and_duplicates(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "feed_frames.parquet")).collect()
    files = defaultdict(lambda: [0, 0, 0, 0, 0])
    groups = defaultdict(list)
    for r in rows:
        v = _parsed(r.value)
        f = files[r.source_file]
        f[0] += 1
        if v is frame_rules:
            f[1] += 1
            continue
        if isinstance(v, dict) and v.get("type") == "ping":
            f[2] += 1
        if isinstance(v, dict) and isinstance(v.get("data"), list):
            f[3] += 1
            f[4] += len(v["data"])
            if any(e is not None for e in v["data"]):
                groups[r.value].append(r.frame_no)
    got = {r.source_file: [r.lines, r.broken_lines, r.ping_lines, r.trade_frames, r.trades] for r in frame_jobs.frame_file_health(spark, folder).collect()}
    assert got == dict(files)
    dups = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got_d = {r.value: (r.copies, r.first_frame_no, r.last_frame_no) for r in frame_jobs.duplicate_frames(spark, folder).collect()}
    assert got_d == {k: (len(v), v[0], v[-1]) for k, v in dups.items()}


def test_feed_latency(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "feed_frames.parquet")).collect()
    hours = defaultdict(lambda: {"frames": 0, "lags": []})
    for r in rows:
        v = _parsed(r.value)
        if v is frame_rules or not isinstance(v, dict) or not isinstance(v.get("data"), list):
            continue
        h = hours[_us(r.received_at) // 3_600_000_000]
        h["frames"] += 1
        for e in v["data"]:
            if isinstance(e, dict) and isinstance(e.get("t"), int) and not isinstance(e.get("t"), bool):
                h["lags"].append(_us(r.received_at) // 1000 - e["t"])
    got = {_us(r.hour) // 3_600_000_000: r for r in frame_jobs.feed_latency_hourly(spark, folder).collect()}
    assert set(got) == set(hours)
    for k, h in hours.items():
        g = got[k]
        lags = h["lags"]
        assert (g.frames, g.trades) == (h["frames"], len(lags))
        assert g.max_lag_ms == (max(lags) if lags else None)
        assert g.late_trades == sum(x > 15000 for x in lags) and g.ahead_trades == sum(x < 0 for x in lags)
        if lags:
            assert abs(g.mean_lag_ms - sum(lags) / len(lags)) <= 1e-6 * max(1.0, abs(g.mean_lag_ms))
