"""Leave out rows early that a later join would drop, with a broadcast table of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20


def drop_most_others(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``wanted``, and a few others.

    Keys are hashed into ``BUCKETS`` buckets. Only the numbers of the buckets
    that ``wanted`` fills are broadcast, so however many keys it holds, a few
    megabytes go to each executor.
    """
    def bucket():
        return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")

    filled = wanted.select(bucket().alias("_bucket")).distinct()
    return rows.withColumn("_bucket", bucket()).join(F.broadcast(filled), "_bucket", "left_semi").drop("_bucket")
