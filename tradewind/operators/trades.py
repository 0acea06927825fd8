"""Envelope -> trade rows: unwrap, explode, flatten and rename."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timecols import epoch_millis_to_timestamp


def conditions_json(codes: Column) -> Column:
    """Condition codes as compact JSON text (``["1","12"]``, ``[]``); null stays null."""
    return F.when(codes.isNotNull(), F.to_json(codes))


def conditions_variant(codes: Column) -> Column:
    """Condition codes as a VARIANT value (semi-structured column); null stays null."""
    return F.when(codes.isNotNull(), F.parse_json(F.to_json(codes)))


def explode_trades(envelopes: DataFrame, keep: list[str], data_col: str = "data") -> DataFrame:
    """One row per element of ``data`` with its 0-based ``position``.

    Null or empty ``data`` gives no rows; a null element gives one row whose
    trade fields are all null.
    """
    return envelopes.select(*keep, F.posexplode(data_col).alias("position", "trade"))


def flatten_trades(trades: DataFrame, keep: list[str]) -> DataFrame:
    """Rename ``c, p, s, t, v`` to the detail names; ``t`` becomes an exact instant."""
    return trades.select(
        *keep,
        conditions_json(F.col("trade.c")).alias("trade_conditions"),
        F.col("trade.p").alias("price"),
        F.col("trade.s").alias("symbol"),
        epoch_millis_to_timestamp(F.col("trade.t")).alias("trade_timestamp"),
        F.col("trade.v").alias("volume"),
    )


def notional(price: str = "price", volume: str = "volume") -> Column:
    """``price * volume``; null when either is null."""
    return F.col(price) * F.col(volume)
