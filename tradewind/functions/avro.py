"""Column functions that encode and decode bare Avro envelopes.

``to_avro`` / ``from_avro`` from the Spark Avro connector are used when the
connector is loaded; otherwise the work runs as Arrow-batched UDFs on the
executors (one Arrow batch per call, no per-row JVM round trip).
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tradewind.functions import avro_codec
from tradewind.schemas import AVRO_ENVELOPE_SCHEMA_JSON, ENVELOPE

# Ship the codec and the batch functions by value so executors need not import this package.
cloudpickle.register_pickle_by_value(avro_codec)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TRADE_ARROW = pa.struct(
    [
        pa.field("c", pa.list_(pa.string())),
        pa.field("p", pa.float64()),
        pa.field("s", pa.string()),
        pa.field("t", pa.int64()),
        pa.field("v", pa.float64()),
    ]
)
_ENVELOPE_ARROW = pa.struct([pa.field("data", pa.list_(_TRADE_ARROW)), pa.field("type", pa.string())])


def _decode_batch(values: pa.Array) -> pa.Array:
    decode = avro_codec.decode_envelope
    out = []
    for i, buf in enumerate(values.to_pylist()):
        try:
            data, type_ = decode(buf)
        except avro_codec.AvroDecodeError as exc:
            raise avro_codec.AvroDecodeError(f"undecodable topic payload at batch row {i}: {exc}") from None
        out.append({"data": data, "type": type_})
    return pa.array(out, type=_ENVELOPE_ARROW)


def _encode_batch(envelopes: pa.Array) -> pa.Array:
    encode = avro_codec.encode_envelope
    out = [None if e is None else encode(e["data"], e["type"]) for e in envelopes.to_pylist()]
    return pa.array(out, type=pa.binary())


_decode_udf = F.arrow_udf(_decode_batch, ENVELOPE)
_encode_udf = F.arrow_udf(_encode_batch, BinaryType())


def _native_avro(spark: SparkSession | None) -> bool:
    if spark is None:
        return False
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroDataToCatalyst")
        return True
    except Exception:
        return False


def from_avro_envelope(value: Column, spark: SparkSession | None = None) -> Column:
    """Decode a bare Avro envelope; an undecodable payload fails the job."""
    if _native_avro(spark):
        from pyspark.sql.avro.functions import from_avro

        return from_avro(value, AVRO_ENVELOPE_SCHEMA_JSON, {"mode": "FAILFAST"})
    return _decode_udf(value)


def to_avro_envelope(envelope: Column, spark: SparkSession | None = None) -> Column:
    """Encode a ``struct<data, type>`` column as a bare Avro datum."""
    if _native_avro(spark):
        from pyspark.sql.avro.functions import to_avro

        return to_avro(envelope, AVRO_ENVELOPE_SCHEMA_JSON)
    return _encode_udf(envelope)
