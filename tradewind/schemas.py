"""Declared schemas of the wire envelope, the topic and the output tables."""

from __future__ import annotations

import json

from pyspark.sql import types as T

TRADE = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType(), True), True),
        T.StructField("p", T.DoubleType(), True),
        T.StructField("s", T.StringType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("v", T.DoubleType(), True),
    ]
)

ENVELOPE = T.StructType(
    [
        T.StructField("data", T.ArrayType(TRADE, True), True),
        T.StructField("type", T.StringType(), True),
    ]
)

ENVELOPE_DDL = "data array<struct<c:array<string>,p:double,s:string,t:bigint,v:double>>, type string"
TRADES_DDL = "array<struct<c:array<string>,p:double,s:string,t:bigint,v:double>>"

# Record layout of the message topic, as a Kafka source row.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

DETAIL = T.StructType(
    [
        T.StructField("trade_conditions", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("trade_timestamp", T.TimestampType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("ingest_timestamp", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

DETAIL_TRADE_COLUMNS = ["trade_conditions", "price", "symbol", "trade_timestamp", "volume"]

SUMMARY = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("trade_timestamp", T.TimestampType(), True),
        T.StructField("price_volume_multiply", T.DoubleType(), True),
        T.StructField("uuid", T.StringType(), True),
        T.StructField("ingest_timestamp", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)


def _nullable(avro_type):
    return ["null", avro_type]


# The wire schema: every field and array element is a union with null first.
AVRO_ENVELOPE_SCHEMA = {
    "type": "record",
    "name": "Envelope",
    "fields": [
        {
            "name": "data",
            "type": _nullable(
                {
                    "type": "array",
                    "items": _nullable(
                        {
                            "type": "record",
                            "name": "Trade",
                            "fields": [
                                {"name": "c", "type": _nullable({"type": "array", "items": _nullable("string")}), "default": None},
                                {"name": "p", "type": _nullable("double"), "default": None},
                                {"name": "s", "type": _nullable("string"), "default": None},
                                {"name": "t", "type": _nullable("long"), "default": None},
                                {"name": "v", "type": _nullable("double"), "default": None},
                            ],
                        }
                    ),
                }
            ),
            "default": None,
        },
        {"name": "type", "type": _nullable("string"), "default": None},
    ],
}

AVRO_ENVELOPE_SCHEMA_JSON = json.dumps(AVRO_ENVELOPE_SCHEMA)


def with_field(schema: T.StructType, name: str, type_name: str) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``schema`` itself is left unchanged)."""
    extra = {"bigint": T.LongType(), "string": T.StringType(), "int": T.IntegerType(), "date": T.DateType()}[type_name]
    return T.StructType(list(schema.fields) + [T.StructField(name, extra, True)])
