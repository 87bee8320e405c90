"""The time-series store divided by shard slot.

All series of a collection, and all names with one hash tag, lie in one slot.  Commands
rewrite only the slots they change; a list of the stored series tells which these are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.functions.series_keys import key_slot
from feedloom.operators import series as ser
from feedloom.operators.block_store import BlockStore
from feedloom.streaming.blocks import BLOCK
from feedloom.streaming.sinks import EPOCH


def top_name() -> Column:
    """The name that decides a series' slot: its collection, or its key outside of collections."""
    return F.when(F.col("collection") == "", F.col("key")).otherwise(F.col("collection"))


def with_slot(items: DataFrame) -> DataFrame:
    """Add the slot of each row as ``block``, worked out once for each name."""
    slots = items.select(top_name().alias("_name")).distinct().withColumn(BLOCK, key_slot("_name").cast("bigint"))
    return items.withColumn("_name", top_name()).join(slots, "_name").drop("_name")


def stored_series(items: DataFrame) -> DataFrame:
    """Each series of some slots with its number of distinct items."""
    slots = items.select(*ser.SERIES, BLOCK).distinct()
    return ser.names(items).select(*ser.SERIES, "n_items").join(slots, ser.SERIES)


def series_slots(spark: SparkSession, path: str) -> BlockStore:
    """The block store of a series store at ``path``."""
    return BlockStore(spark, path, schemas.SERIES_ITEM, ("collection", "key", "date"), {"series": stored_series})


def fill(store: BlockStore, items: DataFrame) -> None:
    """Store all items as the first load."""
    store.replace(with_slot(items), 0)


def apply_commands(store: BlockStore, commands: DataFrame, load: int) -> None:
    """Apply put and delete commands in issue order, rewriting the slots that they change.

    These are the slots of all series put, and those of stored series that a delete names,
    alone or with their collection.  Other slots keep their files.
    """
    held = store.read_derived("series", before=load)
    deletes = commands.where("op = 'delete'")
    changed = (
        with_slot(commands.where("op = 'put' and key is not null").select(*ser.SERIES)).select(BLOCK)
        .union(held.join(deletes.where("key is not null"), ser.SERIES, "left_semi").select(BLOCK))
        .union(held.join(deletes.where("key is null"), "collection", "left_semi").select(BLOCK))
    )
    slots = [r[0] for r in changed.distinct().collect()]
    stored = store.read(slots, before=load).drop(BLOCK)
    store.replace(with_slot(ser.apply_commands(stored, commands)), load, slots)


def slot_report(store: BlockStore, load: int) -> DataFrame:
    """Each slot with items before or after a load, the last one: its series and items now, and whether it was rewritten."""
    before = store.read_derived("series", before=load).select(BLOCK, F.lit(0).alias("_series"), F.lit(0).alias("n_items"))
    after = store.read_derived("series").select(BLOCK, F.lit(1).alias("_series"), "n_items")
    counts = before.unionByName(after).groupBy(BLOCK).agg(F.sum("_series").alias("n_series"), F.sum("n_items").alias("n_items"))
    return counts.join(store.current(), BLOCK).select(
        F.col(BLOCK).cast("int").alias("slot"), "n_series", "n_items", (F.col(EPOCH) == load).alias("rewritten")
    )
