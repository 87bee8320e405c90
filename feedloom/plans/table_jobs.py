"""Table maintenance jobs: overwrite/append/read-back and create-if-missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import tables as tbl

# Reference SQL (DuckDB dialect): the table after overwrite with 0..99 and append of 0..999.
RANGE_ROUNDTRIP_SQL = """
SELECT CAST(range AS BIGINT) AS id FROM range(0, 100)
UNION ALL
SELECT CAST(range AS BIGINT) AS id FROM range(0, 1000)
"""

TRADE_NAMESPACE = "trading"
TRADE_TABLE = "trade"


def range_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with ids 0..99, append ids 0..999, read it back.

    Whatever the location held before is discarded by the overwrite, so every
    run ends with the same 1,100 rows.
    """
    tbl.overwrite(tbl.range_ids(spark, 0, 100), location)
    tbl.append(tbl.range_ids(spark, 0, 1000), location)
    return tbl.read(spark, location, "id bigint")


def create_trade_table_job(
    spark: SparkSession,
    location: str,
    namespace_location: str,
    namespace: str = TRADE_NAMESPACE,
    table: str = TRADE_TABLE,
) -> DataFrame:
    """Create the trade namespace and table over ``location`` if missing; return its rows.

    Existing rows are never dropped or rewritten, so the job can run any number
    of times.
    """
    return tbl.create_trade_table(spark, namespace, table, location, namespace_location)
