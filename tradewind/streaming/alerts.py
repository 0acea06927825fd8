"""Live price alerts: tell requesters when a ticker has moved since its last alert."""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.ordered_groups import stream_groups
from tradewind.sources.sinks import overwrite_partitions
from tradewind.streaming.pipeline import trade_rows
from tradewind.streaming.timeline import Portion, PortionProcess

# The function that follows prices runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE = ["timestamp", "topic", "partition", "offset", "position"]
MOVES = "symbol string, topic string, partition int, offset bigint, position int, price double, reference double, change double"


def _moves(threshold: float):
    """Rows where a symbol's price has moved beyond ``threshold`` since its reference, and at last the reference itself."""

    def run(symbol: str, trades: Iterator[tuple]) -> Iterator[tuple]:
        reference = None
        for _, topic, partition, offset, position, price in trades:
            if reference is None:
                reference = price
                continue
            change = price / reference - 1
            if abs(change) > threshold:
                yield symbol, topic, partition, offset, position, price, reference, change
                reference = price
        yield symbol, None, None, None, None, reference, None, None

    return run


class PriceAlertWriter(PortionProcess):
    """Append an alert for each requester of a ticker whose price has moved beyond ``threshold``.

    A symbol's first trade sets its reference price, and each alert, also one
    that nobody asked for, sets it anew. Trades count in the order of broker
    time, so late ones count too. The reference prices are the state: one row
    per symbol. The trades of one symbol are read one after another by one task,
    which holds a single price, so a busy symbol costs time but no memory.
    """

    def __init__(self, requests: DataFrame, target: str, threshold: float = 0.05):
        self.recipients = requests.where("requested_by is not null and symbol is not null").select("requested_by", "symbol").distinct()
        self.target = target
        self.threshold = threshold

    def __call__(self, portion: Portion) -> None:
        trades = trade_rows(portion.records, PLACE[:4]).where(~F.col("null_element") & F.col("symbol").isNotNull() & (F.col("price") > 0))
        trades = trades.select("symbol", *PLACE, "price")
        references = portion.earlier("references")
        if references is not None:  # they come first: their broker time is null
            missing = [F.lit(None).cast(trades.schema[c].dataType).alias(c) for c in PLACE]
            trades = trades.unionByName(references.select("symbol", *missing, "price"))
        ordered = trades.repartition("symbol").sortWithinPartitions("symbol", *PLACE)
        moves = portion.keep("moves", stream_groups(ordered, "symbol", MOVES, _moves(self.threshold)))
        portion.keep("references", moves.where("topic is null").select("symbol", "price"))
        alerts = moves.where("topic is not null").join(self.recipients, "symbol").withColumn("step", F.lit(portion.step).cast("bigint"))
        overwrite_partitions(alerts, self.target, ["step"])
