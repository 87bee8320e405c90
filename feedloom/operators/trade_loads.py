"""A catalog table of trades in which every row belongs to a named load.

A load is a partition of the table.  Storing it again replaces it, so a producer that
repeats a step after a failure stores no trade twice, and all other rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom import schemas
from feedloom.operators.tables import path_exists, trade_rows

LOAD = "load"


class TradeLoads:
    """The table ``name`` in ``namespace``, with its files at ``location``."""

    def __init__(self, namespace: str, name: str, location: str):
        self.namespace = namespace
        self.table = f"`{namespace}`.`{name}`"
        self.location = location.rstrip("/")

    def create(self, spark: SparkSession) -> None:
        """Create the namespace and the table if missing; rows already at the location belong to it."""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}`")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({schemas.TRADE_DDL}, {LOAD} string) "
            f"USING parquet PARTITIONED BY ({LOAD}, exchange) LOCATION '{self.location}'"
        )
        if path_exists(spark, self.location):
            spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")

    def store(self, trades: DataFrame, load: str) -> None:
        """Store ``trades`` as the load of that name, in place of its earlier rows if it has any."""
        columns = [c for c in schemas.TRADE_COLUMNS if c != "exchange"]
        trades.sparkSession.sql(
            f"INSERT OVERWRITE {self.table} PARTITION ({LOAD} = '{load}', exchange) SELECT {', '.join(columns)}, exchange FROM {{trades}}",
            trades=trades,
        )

    def read(self, spark: SparkSession, load: str | None = None) -> DataFrame:
        """The trades of all loads, or of one."""
        rows = spark.table(self.table)
        return trade_rows(rows if load is None else rows.where(rows[LOAD] == load))
