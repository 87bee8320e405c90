"""Batch readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedloom import schemas
from feedloom.session import table_path


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a table at ``path`` in ``fmt`` with a fixed schema.

    Parquet is the default; any installed format (for example a connector for a
    column store) can be named together with its options.
    """
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables from a folder of Parquet tables by name."""
    return read_table(spark, table_path(tables_dir, name), schemas.TABLE_SCHEMAS[name])


def trade_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "trade_table")


def trade_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "trade_writes")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than cores.

    Feed lines are decoded or tokenised with CPU-heavy expressions; a table
    stored in a few large row groups would otherwise run them on a few tasks.
    Scans that already have enough partitions (any table of real size) are left
    as they are, so no shuffle is added there.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_named(spark, tables_dir, "trade_lines"))


def phrase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_named(spark, tables_dir, "phrase_lines"))


def series_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "series_items")


def series_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "series_puts")


def item_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "item_sets")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "lookup_requests")
