"""Made-up topic records for streaming tests: one Parquet file per arrival."""

from __future__ import annotations

import datetime as dt
import os
import time
from tradewind.schemas import TOPIC

BASE = dt.datetime(2026, 3, 3, 9, 0, 0, tzinfo=dt.timezone.utc)


def trade(symbol, t, price, volume, codes=None):
    return {"c": codes, "p": price, "s": symbol, "t": t, "v": volume}
