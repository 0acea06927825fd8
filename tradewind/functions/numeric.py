"""Numeric column expressions that Spark lacks as built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euclid's algorithm on 64-bit values ends within 93 steps (Fibonacci bound).
_EUCLID_STEPS = 93


def gcd(a: Column, b: Column) -> Column:
    """Greatest common divisor of two non-negative bigint columns, on the JVM."""
    start = F.struct(a.cast("bigint").alias("x"), b.cast("bigint").alias("y"))

    def step(st, _i):
        return F.when(st["y"] == 0, st).otherwise(F.struct(st["y"].alias("x"), F.pmod(st["x"], st["y"]).alias("y")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_EUCLID_STEPS)), start, step, lambda st: st["x"])


def array_gcd(values: Column) -> Column:
    """Greatest common divisor of an array of positive bigints (0 for empty).

    A set holding 1, or a single value, is answered without running Euclid's
    loop, which is the common case and keeps the expression cheap per row.
    """
    full = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: gcd(acc, x))
    return (
        F.when(F.size(values) == 0, F.lit(0).cast("bigint"))
        .when(F.array_contains(values, F.lit(1)), F.lit(1).cast("bigint"))
        .when(F.size(values) == 1, values[0].cast("bigint"))
        .otherwise(full)
    )
