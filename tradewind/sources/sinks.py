"""Table writers: dynamic partition overwrite, so a re-run replaces what it wrote and nothing else."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradewind.sources import storage


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def read_back(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a written table; pass ``schema`` so partition columns keep their declared types."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if missing and make it current."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`" + (f" LOCATION '{location}'" if location else ""))
    spark.catalog.setCurrentDatabase(name)


def create_table(
    spark: SparkSession, name: str, schema_ddl: str, location: str | None = None, partition_by: list[str] | None = None, replace: bool = False, fmt: str = "parquet"
) -> None:
    """Create a catalog table if missing; ``replace`` drops it first (an explicit reset).

    Partitions that lie at ``location`` already, written before the catalog knew the table, are found again.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}{parts}{loc}")
    if partition_by and location and storage.exists(location):
        spark.catalog.recoverPartitions(name)


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so a plan that uses it in several branches computes it once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_partitions(path: str, column: str) -> bool:
    """True when a partitioned table folder holds at least one ``column=<value>`` partition."""
    return any(name.startswith(f"{column}=") for name in storage.names(path))


def current_partitions(written: DataFrame, source: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a partitioned table whose partition ``source`` still has; partitions that have left it stay on disk.

    The list of partitions is sent to all tasks, so the rows of a large partition are not gathered in one.
    """
    present = source.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
    same = reduce(and_, (written[c].eqNullSafe(present[f"_{c}"]) for c in columns))
    return written.join(F.broadcast(present), same, "left_semi")
