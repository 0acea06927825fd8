"""Frame validation, quarantine and backfill against a plain-Python statement of the rules."""

import os

import pytest
from pyspark.sql import functions as F

from tradewind.operators import frame_audit
from tradewind.plans import frame_jobs

import frame_rules

# Made-up frames covering each rule.
CASES = [
    ('{"type":"trade","data":[{"c":["1"],"p":10.5,"s":"A","t":5,"v":2}]}', None, 1),
    ('{"type":"trade","data":[{"p":1,"s":"A","t":5,"v":2},{"p":1,"s":"A","t":5,"v":2}]}', None, 2),
    ('{"type":"other","data":[{"p":1,"s":"A","t":5,"v":2}]}', None, 1),
    ('{"type":"trade","data":null}', None, 0),
    ('{"type":"trade","data":[]}', None, 0),
    ('{"type":"trade","data":[null]}', None, 1),
    ('{"type":"ping"}', "missing_data", 0),
    ('{"data":[]}', "missing_type", 0),
    ("{bad", "not_json", 0),
    ("", "not_json", 0),
    ("   ", "not_json", 0),
    ('{"type":"trade","data":[{"p":"x","s":"A","t":5,"v":2}]}', "bad_type", 0),
    ('{"type":"trade","data":[{"p":1,"s":7,"t":5,"v":2}]}', "bad_type", 0),
    ('{"type":"trade","data":[{"p":1,"s":"A","t":5.0,"v":2}]}', "bad_type", 0),
    ('{"type":"trade","data":[{"c":["1",2],"p":1}]}', "bad_type", 0),
    ('{"type":5,"data":[]}', "bad_type", 0),
    ('{"type":"trade","data":{"p":1}}', "bad_type", 0),
    ('{"type":"trade","data":[5]}', "bad_type", 0),
    ('{"type":"trade","data":[{"p":1,"x":{"a":[1,2]},"s":"A"}], "extra": 1}', None, 1),
    ('  {"type" : "trade" , "data" : [ {"c":[null],"p":1.25} ] }  ', None, 1),
    ('[1,2]', "not_json", 0),
    ('{"type":"trade","data":[]} x', "not_json", 0),
    ('{"type":"trade","data":[{"t":123456789012345678901}]}', "bad_type", 0),
    ('{"type":"trade","data":[{"p":true}]}', "bad_type", 0),
]


@pytest.fixture
def case_frames(spark):
    rows = [(i, "landing/f.jsonl", None, text) for i, (text, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "frame_no bigint, source_file string, received_at timestamp, value string")


def test_python_rules_agree_with_cases():
    for text, expected, _ in CASES:
        assert frame_rules.reason(text) == expected, text


def test_reject_reasons_on_cases(spark, case_frames):
    got = {r.frame_no: r.reason for r in frame_audit.reject_bad_frames(case_frames).collect()}
    for i, (text, expected, _) in enumerate(CASES):
        assert got.get(i) == expected, text


def test_accepted_rows_on_cases(spark, case_frames):
    env = frame_audit.accepted_envelopes(case_frames, ["frame_no"])
    sizes = {r.frame_no: r.n for r in env.select("frame_no", F.coalesce(F.size("data"), F.lit(0)).alias("n")).collect()}
    for i, (_, expected, n) in enumerate(CASES):
        if expected is None:
            assert sizes[i] == n
        else:
            assert i not in sizes


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_reject_reasons_match_python_rules(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = spark.read.parquet(os.path.join(folder, "feed_frames.parquet")).select("frame_no", "value").collect()
    expected = {r.frame_no: frame_rules.reason(r.value) for r in lines}
    got = {r.frame_no: r.reason for r in frame_jobs.reject_bad_frames(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if v is not None}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_backfill_matches_python_rules(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    lines = spark.read.parquet(os.path.join(folder, "feed_frames.parquet")).select("frame_no", "value").collect()
    expected = sorted(
        (r.frame_no, *t) for r in lines if frame_rules.reason(r.value) is None for t in frame_rules.trades(r.value)
    )
    out = frame_jobs.backfill_detail_from_frames(spark, folder).select(
        "frame_no", "position", "trade_conditions", "price", "symbol", "volume",
        F.floor(F.unix_micros("trade_timestamp") / 1000).cast("bigint").alias("t"),
    )
    assert sorted(tuple(r) for r in out.collect()) == expected
    # A second run of the same backfill replaces its rows instead of adding to them.
    again = frame_jobs.backfill_detail_from_frames(spark, folder)
    assert again.count() == len(expected)


def test_skip_bad_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    frames = spark.read.parquet(os.path.join(folder, "feed_frames.parquet"))
    rows = frames.select("frame_no", "source_file", "value").collect()
    bad_files = set()
    for r in rows:
        try:
            frame_rules.parse(r.value)
        except ValueError:
            bad_files.add(r.source_file)
    good, report = frame_audit.load_frames_skip_bad_files(frames)
    assert {r.frame_no for r in good.collect()} == {r.frame_no for r in rows if r.source_file not in bad_files}
    assert {r.source_file for r in report.collect()} == bad_files
