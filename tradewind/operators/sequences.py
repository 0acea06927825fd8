"""Per-symbol sequence operators that stay parallel when one symbol is hot.

A window partitioned by symbol alone sends all trades of a symbol to one
task, and one symbol can carry a large share of the feed. These operators
split each symbol's sequence into time buckets (an hour by default): work
inside a bucket runs in parallel, and only one summary row per bucket
crosses bucket boundaries to carry state (the previous row, a running value).
The summaries grow with the time span, not with the trade rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradewind.functions.timecols import utc_hour


def with_previous(
    df: DataFrame,
    key: list[str],
    order: list[Column],
    carry: list[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the preceding row of the key.

    Rows are ordered by the plain columns ``order`` (ascending, nulls first) within ``key``;
    ``bucket`` must be non-decreasing in that order (default: UTC hour of
    ``trade_timestamp``). The first row of each key gets nulls.
    """
    if bucket is None:
        bucket = utc_hour("trade_timestamp")
    df = df.withColumn("_bucket", bucket)
    part = [*key, "_bucket"]
    inner = Window.partitionBy(*part).orderBy(*order)
    within = df.withColumn("_pos", F.row_number().over(inner))
    for c in carry:
        within = within.withColumn(f"_lag_{c}", F.lag(c).over(inner))
    last_rows = df.groupBy(*part).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*key).orderBy("_bucket")
    carried = last_rows.select(*part, F.lag("_last").over(across).alias("_carry"))
    out = within.join(carried, on=part, how="left")
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    return out.drop("_bucket", "_pos", "_carry", *[f"_lag_{c}" for c in carry])


def with_sequence_number(df: DataFrame, key: list[str], order: list[Column], bucket: Column | None = None) -> DataFrame:
    """Add ``seq``, the 1-based position of each row within its key in ``order``."""
    if bucket is None:
        bucket = utc_hour("trade_timestamp")
    df = df.withColumn("_bucket", bucket)
    part = [*key, "_bucket"]
    within = df.withColumn("_pos", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    sizes = df.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        *part,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        within.join(before, on=part, how="left")
        .withColumn("seq", (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_pos", "_offset")
    )


def _scan_local(alpha: float):
    """Per sorted partition: the recurrence started at 0 within each (symbol, bucket) run."""
    keep = 1.0 - alpha

    def run(batches):
        last_key, acc, seen = None, 0.0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            runs = ((pdf["symbol"] != pdf["symbol"].shift()) | (pdf["_bucket"] != pdf["_bucket"].shift())).cumsum().rename("_run")
            by_run = pdf["price"].groupby(runs)
            pos = by_run.cumcount() + 1
            # pandas starts at the first price instead of 0 and skips NaN
            local = by_run.ewm(alpha=alpha, adjust=False).mean().droplevel(0) - keep**pos * by_run.transform("first")
            local = local.mask(pdf["price"].isna().groupby(runs).cummax())
            if (pdf["symbol"].iloc[0], pdf["_bucket"].iloc[0]) == last_key:  # the run goes on from the batch before
                going_on = runs == runs.iloc[0]
                local = local.where(~going_on, local + keep**pos * acc)
                pos = pos.where(~going_on, pos + seen)
            last_key, acc, seen = (pdf["symbol"].iloc[-1], pdf["_bucket"].iloc[-1]), local.iloc[-1], pos.iloc[-1]
            yield pdf.assign(_local=local, _pos=pos)

    return run


def _scan_carries(alpha: float):
    """Per sorted partition of bucket summaries: the value carried into each bucket and the rows before it."""
    keep = 1.0 - alpha

    def run(batches):
        last_sym, e, before = None, 0.0, 0
        for pdf in batches:
            syms = pdf["symbol"].tolist()
            firsts = pdf["_first_price"].tolist()
            ns = pdf["_n"].tolist()
            lasts = pdf["_last_local"].tolist()
            carry = [0.0] * len(syms)
            offset = [0] * len(syms)
            for i, sym in enumerate(syms):
                if sym != last_sym:
                    last_sym, e, before = sym, float(firsts[i]), 0
                carry[i] = e
                offset[i] = before
                e = keep ** int(ns[i]) * e + float(lasts[i])
                before += int(ns[i])
            yield pdf[["symbol", "_bucket"]].assign(_carry_in=carry, _offset=offset)

    return run


def ewma(df: DataFrame, alpha: float, order: list[Column], bucket: Column | None = None, staging: str | None = None) -> DataFrame:
    """Exponentially weighted moving average of ``price`` per ``symbol`` in ``order``.

    ``ewma_1 = price_1`` and ``ewma_i = alpha * price_i + (1 - alpha) * ewma_(i-1)``.
    Rows are clustered by (symbol, bucket) and sorted; one sequential pass per
    Spark partition runs the recurrence from 0 inside each bucket. A second
    pass over the per-bucket summaries (clustered by symbol) gives each bucket
    the value carried in and the number of rows before it, so
    ``ewma_i = local_i + (1 - alpha)^pos * carry_in`` and ``seq = rows_before + pos``.
    With ``staging``, the scanned rows are written there once, since both the
    summaries and the final join read them.
    """
    if bucket is None:
        bucket = utc_hour("trade_timestamp")
    rows = df.withColumn("_bucket", bucket)
    out_schema = T.StructType(rows.schema.fields + [T.StructField("_local", T.DoubleType()), T.StructField("_pos", T.LongType())])
    local = (
        rows.repartition("symbol", "_bucket")
        .sortWithinPartitions("symbol", "_bucket", *order)
        .mapInPandas(_scan_local(alpha), out_schema)
    )
    if staging is not None:
        local.write.parquet(staging)
        local = df.sparkSession.read.schema(out_schema).parquet(staging)
    summaries = local.groupBy("symbol", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("_local", "_pos").alias("_last_local"),
        F.min_by("price", "_pos").alias("_first_price"),
    )
    carries = (
        summaries.repartition("symbol")
        .sortWithinPartitions("symbol", "_bucket")
        .mapInPandas(_scan_carries(alpha), "symbol string, _bucket timestamp, _carry_in double, _offset long")
    )
    keep = 1.0 - alpha
    return (
        local.join(carries, ["symbol", "_bucket"])
        .withColumn("ewma", F.col("_local") + F.pow(F.lit(keep), F.col("_pos")) * F.col("_carry_in"))
        .withColumn("seq", (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_local", "_pos", "_carry_in", "_offset")
    )
