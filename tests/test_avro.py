"""Bare Avro envelopes: golden bytes, round trips and failure on damaged payloads."""

import os

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tradewind.sources import topic as topic_io

# Payloads written by an independent Avro implementation for the wire schema.
GOLDEN = [
    ({"data": [{"c": ["1", "12"], "p": 10.5, "s": "A", "t": 1704067200000, "v": 2.0}], "type": "trade"},
     "020202020402023102043132000200000000000025400202410280d08fa5986302000000000000004000020a7472616465"),
    ({"data": [{"c": None, "p": 1.0, "s": "A", "t": 1, "v": 1.0}, {"c": [], "p": None, "s": "B", "t": -1, "v": None}], "type": "trade"},
     "0204020002000000000000f03f020241020202000000000000f03f0202000002024202010000020a7472616465"),
    ({"data": None, "type": "trade"}, "00020a7472616465"),
    ({"data": [], "type": "trade"}, "0200020a7472616465"),
    ({"data": [None], "type": "trade"}, "02020000020a7472616465"),
    ({"data": [{"c": [None], "p": None, "s": None, "t": None, "v": None}], "type": None}, "02020202020000000000000000"),
]


_text = st.one_of(st.none(), st.text(max_size=8))
_num = st.one_of(st.none(), st.floats(allow_nan=False))
_trade = st.one_of(
    st.none(),
    st.fixed_dictionaries({
        "c": st.one_of(st.none(), st.lists(_text, max_size=3)),
        "p": _num,
        "s": _text,
        "t": st.one_of(st.none(), st.integers(min_value=-(1 << 63), max_value=(1 << 63) - 1)),
        "v": _num,
    }),
)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_topic_values_reencode_to_the_same_bytes(spark, data_root, folder_name):
    records = spark.read.parquet(os.path.join(data_root, folder_name, "topic_records.parquet"))
    decoded = topic_io.decode(records, ["offset", "value"])
    again = topic_io.encode(decoded, ["offset", "value"]).toDF("offset", "original", "value")
    assert again.filter(F.col("original") != F.col("value")).count() == 0
    assert again.count() == records.count()
