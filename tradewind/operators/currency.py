"""Currency graph of traded pairs, USD conversion and cross-exchange spreads."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timecols import utc_hour, utc_minute
from tradewind.operators.directory import symbol_kinds

TS = "trade_timestamp"
USD = "USD"
USD_LIKE = ("USD", "USDT", "USDC")


def currency_edges(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Undirected edges ``(a, b)`` between the two currencies of each traded forex or crypto symbol."""
    traded = trades.filter(F.col("symbol").isNotNull()).select("symbol").distinct()
    listed = symbol_kinds(directory).filter(F.col("kind").isin("forex", "crypto"))
    sym = traded.join(listed, "symbol")
    after = F.regexp_extract("symbol", r"^[^:]*:(.*)$", 1)
    has_colon = F.instr("symbol", ":") > 0
    fx = sym.filter((F.col("kind") == "forex") & has_colon).select(
        F.substring_index(after, "_", 1).alias("a"),
        F.when(F.instr(after, "_") > 0, F.substr(after, F.instr(after, "_") + 1)).alias("b"),
    ).filter(F.col("b").isNotNull())
    quote = F.col("currency")
    crypto = sym.filter((F.col("kind") == "crypto") & has_colon).select(
        F.when(
            F.endswith(after, quote) & (F.length(after) > F.length(quote)),
            F.substring(after, 1, F.length(after) - F.length(quote)),
        ).alias("a"),
        quote.alias("b"),
    ).filter(F.col("a").isNotNull())
    return fx.unionByName(crypto).filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def currency_components(edges: DataFrame) -> DataFrame:
    """Connected components by min-label propagation with pointer jumping.

    Each round a node takes the smallest label among itself, its neighbours
    and its label's label, so labels travel along paths and down label chains
    at once. Each round is one checkpointed job (lineage stays flat); rounds
    stop when no label changes.
    """
    from tradewind.workspace import checkpoint_root

    checkpoint_root(edges.sparkSession)
    adj = _undirected(edges).checkpoint()
    labels = adj.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        offers = adj.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        jumps = labels.alias("x").join(labels.alias("y"), F.col("x.label") == F.col("y.node")).select(
            F.col("x.node").alias("node"), F.col("y.label").alias("label")
        )
        current = labels.select("node", "label", F.col("label").alias("old"))
        cand = current.unionByName(offers.withColumn("old", F.lit(None).cast("string"))).unionByName(
            jumps.withColumn("old", F.lit(None).cast("string"))
        )
        new = cand.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old")).checkpoint()
        labels = new.select("node", "label")
        if new.filter(F.col("label") != F.col("old")).limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("currency"), F.col("label").alias("component"), "size")


def conversion_hops(edges: DataFrame, target: str = USD) -> DataFrame:
    """Breadth-first distance of each currency to ``target``; ``via`` is the smallest neighbour one hop closer.

    Each round expands the frontier by one edge and is one checkpointed job;
    the search stops when a round reaches no new currency.
    """
    from tradewind.workspace import checkpoint_root

    checkpoint_root(edges.sparkSession)
    adj = _undirected(edges).checkpoint()
    reached = adj.filter(F.col("a") == target).select(F.col("a").alias("currency")).distinct().withColumn(
        "hops", F.lit(0).cast("bigint")
    ).checkpoint()
    for level in itertools.count(1):
        frontier = reached.filter(F.col("hops") == level - 1).select(F.col("currency").alias("a"))
        found = (
            frontier.join(adj, "a")
            .select(F.col("b").alias("currency"))
            .join(reached, "currency", "left_anti")
            .distinct()
            .withColumn("hops", F.lit(level).cast("bigint"))
        )
        grown = reached.unionByName(found).checkpoint()
        if grown.filter(F.col("hops") == level).limit(1).count() == 0:
            break
        reached = grown
    near = reached.select(F.col("currency").alias("b"), F.col("hops").alias("nb_hops"))
    via = (
        reached.join(adj, reached.currency == adj.a)
        .join(near, "b")
        .filter(F.col("nb_hops") == F.col("hops") - 1)
        .groupBy("currency")
        .agg(F.min("b").alias("via"))
    )
    return reached.join(via, "currency", "left").select("currency", "hops", "via")


def cross_exchange_spread(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Per crypto pair and minute: spread between the highest and lowest exchange last price."""
    crypto = directory.filter(F.col("kind") == "crypto").select("symbol").distinct()
    rows = trades.filter(F.col(TS).isNotNull() & (F.col("price") > 0) & (F.instr("symbol", ":") > 0)).join(
        crypto, "symbol", "left_semi"
    )
    last = rows.groupBy("symbol", utc_minute(TS).alias("minute")).agg(
        F.max_by("price", F.struct(TS, "price")).alias("last_price")
    )
    last = last.select(
        F.substring_index("symbol", ":", 1).alias("exchange"),
        F.regexp_extract("symbol", r"^[^:]*:(.*)$", 1).alias("pair"),
        "minute",
        "last_price",
    )
    return (
        last.groupBy("pair", "minute")
        .agg(
            F.countDistinct("exchange").alias("exchanges"),
            F.min_by("exchange", F.struct(-F.col("last_price"), F.col("exchange"))).alias("high_exchange"),
            F.min_by("exchange", F.struct(F.col("last_price"), F.col("exchange"))).alias("low_exchange"),
            F.max("last_price").alias("_hi"),
            F.min("last_price").alias("_lo"),
        )
        .filter(F.col("exchanges") >= 2)
        .select("pair", "minute", "exchanges", "high_exchange", "low_exchange", (F.col("_hi") / F.col("_lo") - 1).alias("spread"))
    )


def usd_notional_asof(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Notional in USD using the latest forex rate at or before each trade: an as-of join.

    Rates and trades are unioned and ordered per (quote, hour bucket); a
    trade takes the last rate seen in its bucket, or else the last rate of the
    nearest earlier bucket, found from one summary row per bucket.
    """
    kinds = symbol_kinds(directory)
    rows = trades.filter(
        F.col("symbol").isNotNull() & F.col(TS).isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
    )
    considered = rows.join(kinds.select("symbol", F.col("currency").alias("quote")), "symbol")
    forex = directory.filter(F.col("kind") == "forex").select("symbol").distinct()
    pair = F.regexp_extract("symbol", r"^[^:]*:(.*)$", 1)
    rates = (
        trades.filter(F.col(TS).isNotNull() & F.col("price").isNotNull() & (F.instr("symbol", ":") > 0))
        .join(forex, "symbol", "left_semi")
        .filter(pair.endswith("_USD"))
        .select(F.regexp_extract(pair, r"^(.*)_USD$", 1).alias("quote"), TS, F.col("price").alias("_rate"))
    )
    needs_rate = considered.filter(~F.col("quote").isin(*USD_LIKE))
    events = needs_rate.select(
        "quote", TS, F.lit(1).alias("_kind"), F.lit(None).cast("double").alias("_rate"),
        "symbol", "price", "volume",
    ).unionByName(
        rates.select("quote", TS, F.lit(0).alias("_kind"), "_rate", F.lit(None).cast("string").alias("symbol"),
                     F.lit(None).cast("double").alias("price"), F.lit(None).cast("double").alias("volume"))
    ).withColumn("_bucket", utc_hour(TS))
    inner = Window.partitionBy("quote", "_bucket").orderBy(TS, "_kind", "_rate").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("_seen", F.last("_rate", ignorenulls=True).over(inner))
    last_per_bucket = rates.withColumn("_bucket", utc_hour(TS)).groupBy("quote", "_bucket").agg(
        F.max_by("_rate", F.struct(TS, "_rate")).alias("_last")
    )
    prior = Window.partitionBy("quote").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = needs_rate.select("quote", utc_hour(TS).alias("_bucket")).distinct()
    # Buckets with trades but no rates take the last rate of any earlier bucket.
    carry_all = (
        bucket_starts.join(last_per_bucket, ["quote", "_bucket"], "full")
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(prior))
        .select("quote", "_bucket", "_carry")
    )
    priced = (
        within.filter(F.col("_kind") == 1)
        .join(carry_all, ["quote", "_bucket"], "left")
        .select("symbol", TS, "price", "volume", "quote", F.coalesce("_seen", "_carry").alias("rate"))
    )
    usd = considered.filter(F.col("quote").isin(*USD_LIKE)).select(
        "symbol", TS, "price", "volume", "quote", F.lit(1.0).alias("rate")
    )
    return priced.unionByName(usd).withColumn("usd_notional", F.col("price") * F.col("volume") * F.col("rate"))
