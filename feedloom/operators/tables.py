"""Table writes and reads: overwrite, append, read back, create-if-missing.

Parquet is the default format; a transactional format can be named through
``fmt`` where its connector is installed.  Parquet has no atomic commit, so a
result is always written to a fresh location rather than over a table that is
being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the table's contents with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Add ``df``'s rows to the table, keeping duplicates."""
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the table's current contents."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a Parquet table at ``path`` and return the table read back.

    Cuts lineage at a table on shared storage: later steps read the stored
    columns (with filter push-down and column pruning) instead of recomputing
    ``df``, and survive the loss of the executors that computed it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_trade_store(df: DataFrame, path: str) -> None:
    """Write a trade table laid out by exchange, rows sorted in clustering order per file."""
    rows = df.select(*schemas.TRADE_COLUMNS).sortWithinPartitions("exchange", "direction", "symbol", "timestamp")
    overwrite(rows, path, partition_by=["exchange"])


def read_trade_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a trade table written by ``write_trade_store`` with its declared schema."""
    return trade_rows(read(spark, path, schemas.TRADE))


def trade_rows(stored: DataFrame) -> DataFrame:
    """The trade columns; a partition folder cannot name the exchange '', which comes back as null."""
    exchange = F.coalesce("exchange", F.lit("")).alias("exchange")
    return stored.select(*[exchange if c == "exchange" else c for c in schemas.TRADE_COLUMNS])


def range_ids(spark: SparkSession, start: int, end: int) -> DataFrame:
    """One bigint column ``id`` holding ``start`` to ``end - 1``."""
    return spark.range(start, end).select(F.col("id").cast("bigint").alias("id"))


def create_trade_table(
    spark: SparkSession, namespace: str, name: str, location: str, namespace_location: str
) -> DataFrame:
    """Create the namespace and the trade table over ``location`` if missing.

    The table is partitioned by exchange.  Existing rows at the location are
    never dropped or rewritten; running this again changes nothing.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{namespace_location}'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{name}` ({schemas.TRADE_DDL}) "
        f"USING parquet PARTITIONED BY (exchange) LOCATION '{location}'"
    )
    if path_exists(spark, location):
        # Registers partition folders already present at the location; rows are untouched.
        spark.sql(f"ALTER TABLE `{namespace}`.`{name}` RECOVER PARTITIONS")
    return trade_rows(spark.table(f"`{namespace}`.`{name}`"))
