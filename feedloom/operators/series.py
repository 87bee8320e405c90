"""The keyed daily time-series store as DataFrame operators.

The store is one long table ``(collection, key, date, value, params)``; the
collection is ``''`` for top-level keys.  A series is a *set* of items, so two
items are equal when date, value and params are equal, params compared as
sets of entries.  Commands (puts and deletes) are applied as joins against the
small command tables; the store itself is never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.series_keys import glob_to_regex, hash_tag, item_identity, key_slot

SERIES = ["collection", "key"]
ITEM_COLUMNS = ["collection", "key", "date", "value", "params"]


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per distinct item of each series (params compared as sets)."""
    ident = items.withColumn("_pe", item_identity()[2])
    return ident.dropDuplicates(["collection", "key", "date", "value", "_pe"]).select(*ITEM_COLUMNS)


def date_spine(items: DataFrame, end: dt.date | str | None = None) -> DataFrame:
    """Every day from each series' first date up to, not including, ``end``.

    ``end`` defaults to each series' last date plus one day.  A given end before
    some series' first date fails the job rather than counting backwards.
    """
    bounds = items.groupBy(*SERIES).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    stop = F.date_add("_last", 1) if end is None else F.lit(end).cast("date")
    checked = bounds.withColumn("_end", stop).withColumn(
        "_end",
        F.when(
            F.col("_first") > F.col("_end"),
            F.raise_error(F.concat(F.lit("date_spine: end lies before the first date of series "), F.col("key"))),
        ).otherwise(F.col("_end")),
    )
    days = F.when(
        F.col("_first") < F.col("_end"), F.sequence(F.col("_first"), F.date_sub(F.col("_end"), 1))
    ).otherwise(F.array().cast("array<date>"))
    return checked.select(*SERIES, F.explode(days).alias("date"))


def gaps(items: DataFrame) -> DataFrame:
    """Days strictly between a series' first and last date with no item.

    Each distinct date looks at the series' next date; the days in between are
    the gap.  No full calendar is built and joined.
    """
    dates = items.select(*SERIES, "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    spans = dates.withColumn("_next", nxt).where(F.datediff("_next", "date") > 1)
    return spans.select(*SERIES, F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"))


def names(items: DataFrame) -> DataFrame:
    """Each (collection, key) with its number of distinct items and date extent."""
    return (
        distinct_items(items)
        .groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _latest_command(commands: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the last command in issue order (issued_at, then put_id)."""
    order = F.struct("issued_at", "put_id")
    payload = F.struct("op", "items", "issued_at", "put_id")
    return commands.groupBy(*keys).agg(F.max_by(payload, order).alias("_cmd"))


ITEMS_TYPE = "array<struct<date:date,value:double,params:map<string,double>>>"


def _flatten(latest_puts: DataFrame) -> DataFrame:
    """One row per item of each chosen put; a put with no items gives no rows."""
    return latest_puts.select(*SERIES, F.inline(F.coalesce("_cmd.items", F.array().cast(ITEMS_TYPE))))


def put(items: DataFrame, commands: DataFrame, top_level: bool = False) -> DataFrame:
    """Apply put commands: each put replaces the whole series with its items.

    ``top_level`` selects the bulk form (collection ``''``); otherwise puts into
    named collections.  Other commands are ignored.  Untouched rows are kept
    unchanged, repeats included; replaced series hold their distinct new items.
    """
    coll = F.col("collection") == F.lit("") if top_level else F.col("collection") != F.lit("")
    puts = commands.where((F.col("op") == "put") & coll & F.col("key").isNotNull())
    latest = _latest_command(puts, SERIES)
    new_items = distinct_items(_flatten(latest).select(*ITEM_COLUMNS))
    kept = items.join(latest.select(*SERIES), SERIES, "left_anti")
    return kept.unionByName(new_items)


def delete(items: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply delete commands: a key drops one series, a null key a whole collection."""
    deletes = commands.where(F.col("op") == "delete")
    by_key = deletes.where(F.col("key").isNotNull()).select(*SERIES).distinct()
    by_coll = deletes.where(F.col("key").isNull()).select("collection").distinct()
    return items.join(by_key, SERIES, "left_anti").join(by_coll, "collection", "left_anti")


def apply_commands(items: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply all puts and deletes in issue order; return the store as sets of items.

    A series' fate is decided by the latest of: the last command naming it and
    the last whole-collection delete of its collection.  Series no command
    touches keep their items (collapsed to distinct items).
    """
    keyed = _latest_command(commands.where(F.col("key").isNotNull()), SERIES)
    coll_deletes = (
        commands.where((F.col("op") == "delete") & F.col("key").isNull())
        .groupBy("collection")
        .agg(F.max(F.struct("issued_at", "put_id")).alias("_cdel"))
    )
    untouched = items.join(keyed.select(*SERIES), SERIES, "left_anti").join(
        coll_deletes.select("collection"), "collection", "left_anti"
    )
    winners = keyed.join(coll_deletes, "collection", "left").where(
        (F.col("_cmd.op") == "put")
        & (F.col("_cdel").isNull() | (F.struct("_cmd.issued_at", "_cmd.put_id") > F.col("_cdel")))
    )
    new_items = _flatten(winners).select(*ITEM_COLUMNS)
    return distinct_items(untouched.unionByName(new_items))


def get_many(items: DataFrame, wanted: DataFrame) -> DataFrame:
    """Nested series of the wanted (collection, key) pairs; missing ones are left out.

    ``items`` is an array of distinct items sorted by date, then value.
    """
    chosen = distinct_items(items.join(wanted.select(*SERIES).distinct(), SERIES, "left_semi"))
    nested = chosen.groupBy(*SERIES).agg(F.collect_list(F.struct("date", "value", "params")).alias("items"))
    ordered = F.array_sort(
        "items",
        lambda a, b: F.when(a["date"] < b["date"], -1)
        .when(a["date"] > b["date"], 1)
        .when(a["value"] < b["value"], -1)
        .when(a["value"] > b["value"], 1)
        .otherwise(0),
    )
    return nested.select(*SERIES, ordered.alias("items"))


def last_item_per_key(sets: DataFrame) -> DataFrame:
    """Last-write-wins content of single-item buckets (order: issued_at, then set_id)."""
    payload = F.struct("set_id", "date", "value", "params")
    latest = sets.groupBy("key").agg(F.max_by(payload, F.struct("issued_at", "set_id")).alias("_w"))
    return latest.select("key", "_w.set_id", "_w.date", "_w.value", "_w.params")


def top_level_names(items: DataFrame) -> DataFrame:
    """Top-level names of the store with their row counts.

    A top-level key is its own name; all rows of a named collection belong to
    the collection's name.  Rows are counted per name with partial aggregation,
    so the busy collection costs one partial row per task.
    """
    name = F.when(F.col("collection") == "", F.col("key")).otherwise(F.col("collection"))
    return items.select(name.alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n_rows"))


def keys_by_pattern(items: DataFrame, pattern: str = "bucket:*") -> DataFrame:
    """Distinct top-level names matching a glob pattern (whole name, case-sensitive)."""
    regex = glob_to_regex(pattern)
    return top_level_names(items).where(F.col("name").rlike(regex)).select("name")


def shard_report(items: DataFrame) -> DataFrame:
    """Each top-level name with its hash tag and shard slot."""
    return top_level_names(items).select("name", hash_tag("name").alias("tag"), key_slot("name").alias("slot"))


def slot_skew(items: DataFrame) -> DataFrame:
    """Per shard slot: distinct top-level names and stored rows under them."""
    per_name = top_level_names(items).withColumn("slot", key_slot("name"))
    return per_name.groupBy("slot").agg(
        F.count(F.lit(1)).alias("n_names"), F.sum("n_rows").cast("bigint").alias("n_rows")
    )


def fill_gaps(items: DataFrame) -> DataFrame:
    """Every series with items on each day from its first to its last date.

    A day without items gets those of the latest earlier day that has any, with
    ``filled`` true; the distinct items themselves have it false.
    """
    days = distinct_items(items).groupBy(*SERIES, "date").agg(F.collect_list(F.struct("value", "params")).alias("_items"))
    following = F.lead("date").over(Window.partitionBy(*SERIES).orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    daily = days.withColumn("_until", until).select(*SERIES, F.col("date").alias("_from"), "_items", F.explode(F.sequence("date", "_until")).alias("date"))
    return daily.select(*SERIES, "date", F.inline("_items"), (F.col("date") != F.col("_from")).alias("filled"))
