"""A stored table in blocks, of which each load rewrites only those that it changes.

A load writes its blocks into a folder of its own and at last lists them in a manifest.
Until then readers see the blocks of earlier loads, and a load that is run again reads the
table as it was before and replaces its own folder, so it gives the same table.

Small tables derived from the rows, such as totals of each block, are renewed with the
blocks.  Reading them takes no scan of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.streaming.blocks import BLOCK, BlockTable
from feedloom.streaming.sinks import EPOCH, EpochSink

MANIFEST = T.StructType([T.StructField(BLOCK, T.LongType()), T.StructField("n_rows", T.LongType())])
ROWS = "rows"


class BlockStore:
    """A table at ``path`` with rows of schema ``row``, sorted by ``sort_by`` in each file.

    ``derived`` names the tables kept beside the rows, each with the function that makes it
    from rows with their ``block``; its result has a ``block`` column too.  The number of
    blocks must be bounded, since a list of them is held in the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        row: T.StructType,
        sort_by: tuple[str, ...] = (),
        derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.row = row
        self.sort_by = sort_by
        self.derived = derived or {}
        self.blocks = BlockTable(self.path)
        self.manifest = EpochSink(f"{self.path}/manifest")

    def current(self, before: int | None = None) -> DataFrame:
        """(block, epoch, n_rows): the last load that wrote each block, among those before ``before``."""
        written = self.manifest.read_all(self.spark, MANIFEST)
        if before is not None:
            written = written.where(F.col(EPOCH) < before)
        return written.groupBy(BLOCK).agg(F.max(EPOCH).alias(EPOCH), F.max_by("n_rows", EPOCH).alias("n_rows"))

    def read(self, blocks: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows, with their ``block``, of all blocks or of some."""
        wanted = None if blocks is None else set(blocks)
        held = self.current(before).where("n_rows > 0").collect()
        versions = {r[BLOCK]: r[EPOCH] for r in held if wanted is None or r[BLOCK] in wanted}
        return self.blocks.read(self.spark, ROWS, self.row, versions)

    def read_derived(self, name: str, before: int | None = None) -> DataFrame:
        """A derived table, with the ``block`` of each row."""
        empty = self.spark.createDataFrame([], T.StructType([*self.row.fields, T.StructField(BLOCK, T.LongType())]))
        rows = EpochSink(f"{self.path}/{name}").read_all(self.spark, self.derived[name](empty).schema)
        return rows.join(self.current(before).select(BLOCK, EPOCH), [BLOCK, EPOCH], "left_semi").drop(EPOCH)

    def replace(self, rows: DataFrame, load: int, blocks: Iterable[int] = ()) -> None:
        """Put ``rows``, which have a ``block`` column, in place of their blocks and of ``blocks``.

        Loads are numbered from 0 upwards.  A block of ``blocks`` without rows becomes empty.
        """
        columns = [*self.row.fieldNames(), BLOCK]
        self.blocks.write(rows.select(*columns), ROWS, load, self.sort_by)
        schema = T.StructType([*self.row.fields, T.StructField(BLOCK, T.LongType())])
        written = self.spark.read.schema(schema).parquet(f"{self.path}/{ROWS}/{EPOCH}={load}").select(*columns)
        for name, derive in self.derived.items():
            EpochSink(f"{self.path}/{name}").write(derive(written), load)
        emptied = self.spark.createDataFrame([(b, 0) for b in blocks], MANIFEST)
        sizes = written.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("n_rows")).unionByName(emptied)
        # One file, so that a load becomes visible as a whole.
        self.manifest.write(sizes.groupBy(BLOCK).agg(F.sum("n_rows").alias("n_rows")).coalesce(1), load)
