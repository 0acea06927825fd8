"""Jobs over the detail table (one row per written trade) and the symbol directory.

Each job takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``. Jobs whose input is "the detail table" first remove the
copies that retried micro-batches appended (``operators.replays``).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.schemas import with_field
from tradewind.operators import activity, bars, currency, directory, signals, sketches, summary
from tradewind.operators.replays import without_replays
from tradewind.sources import tables as T
from tradewind.sources.sinks import current_partitions, has_partitions, overwrite_partitions, read_back, staged
from tradewind.functions.timecols import utc_date
from tradewind.workspace import job_folder, run_folder


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.DETAIL)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return without_replays(_detail(spark, folder))


def _clean_once(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The cleaned detail rows written once for jobs whose plans read them in more than one branch."""
    return staged(_clean(spark, folder), run_folder(spark, f"{job}_clean_detail", folder))


def _dir(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.DIRECTORY)


def avg_notional(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price * volume per (symbol, exact trade timestamp): the summary's measure in batch."""
    return bars.avg_notional(_clean(spark, folder))


def window_avg_notional_15s(spark: SparkSession, folder: str) -> DataFrame:
    return bars.window_avg_notional(_clean(spark, folder), "15 seconds")


def ohlcv_1m(spark: SparkSession, folder: str) -> DataFrame:
    return bars.minute_bars(_clean(spark, folder))


def ohlcv_1m_filled(spark: SparkSession, folder: str) -> DataFrame:
    return bars.filled_minute_bars(_clean(spark, folder))


def vwap_daily(spark: SparkSession, folder: str) -> DataFrame:
    return bars.vwap_daily(_clean(spark, folder))


def sliding_vwap_1m(spark: SparkSession, folder: str) -> DataFrame:
    return bars.sliding_vwap(_clean(spark, folder), "1 minute", "15 seconds")


def top_symbols_by_notional(spark: SparkSession, folder: str) -> DataFrame:
    return bars.top_symbols_by_notional(_clean(spark, folder), 10)


def last_trade_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    # Copies carry equal values, so the latest trade is the same with or without them.
    return bars.last_trade_per_symbol(_detail(spark, folder))


def symbol_day_stats(spark: SparkSession, folder: str) -> DataFrame:
    return bars.symbol_day_stats(_clean(spark, folder))


def realized_volatility_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return bars.realized_volatility_hourly(_clean(spark, folder))


def trade_returns(spark: SparkSession, folder: str) -> DataFrame:
    return signals.trade_returns(_clean_once(spark, folder, "trade_returns"))


def price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    return signals.price_jumps(_clean_once(spark, folder, "price_jumps"), 0.05)


def ewma_price(spark: SparkSession, folder: str) -> DataFrame:
    return signals.ewma_price(_clean(spark, folder), 0.1, staging=run_folder(spark, "ewma_scan", folder))


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return signals.trading_sessions(_clean(spark, folder), 60)


def return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return signals.return_correlation(_clean_once(spark, folder, "return_correlation"), 20)


def activity_by_kind_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.activity_by_kind_hourly(_clean(spark, folder), _dir(spark, folder))


def notional_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return activity.notional_rollup(_clean(spark, folder), _dir(spark, folder))


def unlisted_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return activity.unlisted_symbols(_clean(spark, folder), _dir(spark, folder))


def ingest_lag_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.ingest_lag_hourly(_clean(spark, folder))


def batch_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return activity.batch_quality_report(_detail(spark, folder))


def identical_trades(spark: SparkSession, folder: str) -> DataFrame:
    return activity.identical_trades(_clean(spark, folder))


def condition_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.condition_code_counts(_clean(spark, folder))


def directory_current(spark: SparkSession, folder: str) -> DataFrame:
    return directory.directory_current(_dir(spark, folder))


def directory_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return directory.directory_conflicts(_dir(spark, folder))


def approx_distinct_symbols_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_symbols_hourly(_detail(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_price_quantiles(_clean(spark, folder))


def heavy_hitter_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_symbols(_detail(spark, folder), 1)


def currency_components(spark: SparkSession, folder: str) -> DataFrame:
    return currency.currency_components(currency.currency_edges(_detail(spark, folder), _dir(spark, folder)))


def conversion_hops(spark: SparkSession, folder: str) -> DataFrame:
    return currency.conversion_hops(currency.currency_edges(_detail(spark, folder), _dir(spark, folder)), "USD")


def cross_exchange_spread(spark: SparkSession, folder: str) -> DataFrame:
    # Last prices per minute are unchanged by copies, so no replay removal is needed.
    return currency.cross_exchange_spread(_detail(spark, folder), _dir(spark, folder))


def usd_notional_asof(spark: SparkSession, folder: str) -> DataFrame:
    return currency.usd_notional_asof(_clean_once(spark, folder, "usd_notional_asof"), _dir(spark, folder))


def summary_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    return summary.latest_revision(T.read_table(spark, folder, T.SUMMARY))


def summary_revision_churn(spark: SparkSession, folder: str) -> DataFrame:
    return summary.revision_churn(T.read_table(spark, folder, T.SUMMARY))


def summary_upsert_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the summary changelog into a keyed current-state table, batches out of order and repeated.

    The batches are applied in three upserts (every third batch shifted, so
    later batches arrive before earlier ones) and then all of them again; the
    table ends with each key's highest-batch revision either way.
    """
    from tradewind.sources.state_table import KeyedStateTable

    revisions = T.read_table(spark, folder, T.SUMMARY).select(
        "symbol", "trade_timestamp", "price_volume_multiply", "batch_id", "ingest_timestamp", "uuid"
    )
    table = KeyedStateTable(job_folder(spark, "summary_state", folder), ["symbol", "trade_timestamp"], "batch_id", buckets=16)
    for part in (2, 0, 1):
        table.upsert(spark, revisions.filter(F.pmod(F.col("batch_id"), F.lit(3)) == part))
    table.upsert(spark, revisions)
    return table.read(spark, revisions.schema)


def summary_detail_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return summary.reconcile(T.read_table(spark, folder, T.SUMMARY), _clean(spark, folder))


BATCH_BLOCK = 1000


def _equal(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    """Rows agree in ``columns``, nulls included: rows without a batch form a block of their own."""
    return reduce(and_, (a[c].eqNullSafe(b[c]) for c in columns))


def dedupe_replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a copy of the detail table without the extra rows of replayed micro-batches.

    The copy follows its input. It is partitioned by blocks of ``BATCH_BLOCK``
    batches (a day of 3-second batches is about 29 blocks, not 28,800 tiny
    folders). A fingerprint of each block's input rows is kept beside it, and a
    run cleans and replaces only blocks whose fingerprint is new.
    """
    block = F.floor(F.col("batch_id") / F.lit(BATCH_BLOCK)).cast("bigint")
    target = job_folder(spark, "detail_by_block", folder)
    seen = f"{target}_seen"
    detail = _detail(spark, folder)
    blocked = detail.withColumn("batch_block", block)
    current = staged(
        blocked.groupBy("batch_block").agg(F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*detail.columns)).alias("content")),
        run_folder(spark, "detail_by_block_content", folder),
    )
    changed = current
    if has_partitions(seen, "batch_block"):
        before = read_back(spark, seen, current.schema)
        changed = current.join(before, _equal(current, before, current.columns), "left_anti")
    changed = staged(changed.select(*current.columns), run_folder(spark, "detail_by_block_changes", folder))
    if not changed.isEmpty():
        fixed = without_replays(blocked.join(changed, _equal(blocked, changed, ["batch_block"]), "left_semi").select(*detail.columns))
        overwrite_partitions(fixed.withColumn("batch_block", block), target, ["batch_block"])
        overwrite_partitions(changed, seen, ["batch_block"])
    elif not has_partitions(target, "batch_block"):
        return detail
    cleaned = read_back(spark, target, blocked.schema)
    return cleaned.join(current, _equal(cleaned, current, ["batch_block"]), "left_semi").select(*detail.columns)


def partition_detail_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the detail table without copies, partitioned by UTC trade date, and read it back."""
    target = job_folder(spark, "detail_by_day", folder)
    clean = _clean(spark, folder).withColumn("trade_date", utc_date("trade_timestamp"))
    overwrite_partitions(clean, target, ["trade_date"])
    days = _detail(spark, folder).select(utc_date("trade_timestamp").alias("trade_date"))
    return current_partitions(read_back(spark, target, clean.schema), days, ["trade_date"]).select(*clean.columns)


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from tradewind.operators import profiles

    return profiles.symbol_clusters(
        _clean_once(spark, folder, "symbol_clusters"), _dir(spark, folder), staging=run_folder(spark, "symbol_profiles", folder)
    )


def trade_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    from tradewind.operators import profiles

    return profiles.trade_anomaly_scores(_clean_once(spark, folder, "trade_anomaly_scores"))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from tradewind.operators import profiles

    return profiles.volume_forecast(_clean_once(spark, folder, "volume_forecast"))
