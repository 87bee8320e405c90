"""Jobs over the time-series store (``series_items``) and its command logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.operators import series as ser
from feedloom.operators import series_slots
from feedloom.operators import tables as tbl
from feedloom.session import work_path
from feedloom.sources import tables

# Reference SQL (DuckDB dialect).
ITEM_SET_GET_SQL = """
SELECT key, arg_max(set_id, (issued_at, set_id)) AS set_id,
       arg_max(date, (issued_at, set_id)) AS date,
       arg_max(value, (issued_at, set_id)) AS value,
       arg_max(params, (issued_at, set_id)) AS params
FROM item_sets GROUP BY key
"""

SERIES_DISTINCT_SQL = """
SELECT collection, key, date, value, any_value(params) AS params
FROM series_items GROUP BY collection, key, date, value, list_sort(map_entries(params))
"""

SERIES_NAMES_SQL = f"""
SELECT collection, key, count(*) AS n_items, min(date) AS first_date, max(date) AS last_date
FROM ({SERIES_DISTINCT_SQL}) GROUP BY collection, key
"""

KEYS_BY_PATTERN_SQL = """
SELECT DISTINCT name FROM (
  SELECT CASE WHEN collection = '' THEN key ELSE collection END AS name FROM series_items)
WHERE starts_with(name, 'bucket:')
"""

def _put_sql(collection_test: str) -> str:
    return f"""
WITH last AS (
  SELECT collection, key, arg_max(items, (issued_at, put_id)) AS items FROM series_puts
  WHERE op = 'put' AND key IS NOT NULL AND {collection_test} GROUP BY collection, key),
new_items AS (
  SELECT collection, key, u.date AS date, u.value AS value, any_value(u.params) AS params
  FROM (SELECT collection, key, unnest(coalesce(items, [])) AS u FROM last)
  GROUP BY collection, key, u.date, u.value, list_sort(map_entries(u.params)))
SELECT i.* FROM series_items i
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.collection = i.collection AND l.key = i.key)
UNION ALL
SELECT * FROM new_items
"""


SERIES_PUT_SQL = _put_sql("collection <> ''")
SERIES_PUT_MANY_SQL = _put_sql("collection = ''")

SERIES_COMMANDS_APPLY_SQL = """
WITH keyed AS (
  SELECT collection, key, arg_max(op, (issued_at, put_id)) AS op, arg_max(items, (issued_at, put_id)) AS items,
         max((issued_at, put_id)) AS t
  FROM series_puts WHERE key IS NOT NULL GROUP BY collection, key),
cdel AS (
  SELECT collection, max((issued_at, put_id)) AS t FROM series_puts
  WHERE op = 'delete' AND key IS NULL GROUP BY collection),
untouched AS (
  SELECT i.* FROM series_items i
  WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.collection = i.collection AND k.key = i.key)
    AND NOT EXISTS (SELECT 1 FROM cdel c WHERE c.collection = i.collection)),
winners AS (
  SELECT k.collection, k.key, k.items FROM keyed k LEFT JOIN cdel c ON c.collection = k.collection
  WHERE k.op = 'put' AND (c.t IS NULL OR k.t > c.t)),
new_items AS (
  SELECT collection, key, u.date AS date, u.value AS value, u.params AS params
  FROM (SELECT collection, key, unnest(coalesce(items, [])) AS u FROM winners)),
all_rows AS (SELECT * FROM untouched UNION ALL SELECT * FROM new_items)
SELECT collection, key, date, value, any_value(params) AS params
FROM all_rows GROUP BY collection, key, date, value, list_sort(map_entries(params))
"""

SERIES_DELETE_SQL = """
SELECT i.* FROM series_items i
WHERE NOT EXISTS (SELECT 1 FROM series_puts d WHERE d.op = 'delete' AND d.collection = i.collection
                  AND (d.key IS NULL OR d.key = i.key))
"""

DATE_SPINE_SQL = """
WITH b AS (SELECT collection, key, min(date) AS f, max(date) AS l FROM series_items GROUP BY collection, key)
SELECT collection, key, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b
"""

SERIES_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT collection, key, date FROM series_items),
     b AS (SELECT collection, key, min(date) AS f, max(date) AS l FROM d GROUP BY collection, key),
     s AS (SELECT collection, key, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT s.collection, s.key, s.date FROM s
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.collection = s.collection AND d.key = s.key AND d.date = s.date)
"""


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, name)
    tbl.overwrite(df.select(*ser.ITEM_COLUMNS), path)
    return tbl.read(spark, path, schemas.SERIES_ITEM)


def series_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series collapsed to its distinct items."""
    return ser.distinct_items(tables.series_items(spark, tables_dir))


def series_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series with items on each day, the last known ones carried over missing days."""
    return ser.fill_gaps(tables.series_items(spark, tables_dir))


def date_spine(spark: SparkSession, tables_dir: str, end: dt.date | None = None) -> DataFrame:
    """Every day from each series' first date up to an end (default: its last date + 1)."""
    return ser.date_spine(tables.series_items(spark, tables_dir), end)


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days inside each stored series."""
    return ser.gaps(tables.series_items(spark, tables_dir))


def series_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series names per collection with distinct item count and date extent."""
    return ser.names(tables.series_items(spark, tables_dir))


def series_put(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the put commands into named collections."""
    out = ser.put(tables.series_items(spark, tables_dir), tables.series_commands(spark, tables_dir), top_level=False)
    return _store(spark, out, "series_put")


def series_put_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the bulk top-level put commands."""
    out = ser.put(tables.series_items(spark, tables_dir), tables.series_commands(spark, tables_dir), top_level=True)
    return _store(spark, out, "series_put_many")


def series_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the delete commands."""
    out = ser.delete(tables.series_items(spark, tables_dir), tables.series_commands(spark, tables_dir))
    return _store(spark, out, "series_delete")


def series_commands_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after all commands in issue order, as sets of items."""
    out = ser.apply_commands(tables.series_items(spark, tables_dir), tables.series_commands(spark, tables_dir))
    return _store(spark, out, "series_commands_apply")


def series_get_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested series of every name the command log mentions; absent names left out."""
    wanted = tables.series_commands(spark, tables_dir).where(F.col("key").isNotNull())
    return ser.get_many(tables.series_items(spark, tables_dir), wanted)


def item_set_get(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-write-wins content of each single-item bucket."""
    return ser.last_item_per_key(tables.item_sets(spark, tables_dir))


def keys_by_pattern(spark: SparkSession, tables_dir: str, pattern: str = "bucket:*") -> DataFrame:
    """Top-level names of the store matching a glob."""
    return ser.keys_by_pattern(tables.series_items(spark, tables_dir), pattern)


def key_shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard slot of every top-level name."""
    return ser.shard_report(tables.series_items(spark, tables_dir))


def slot_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and rows per shard slot."""
    return ser.slot_skew(tables.series_items(spark, tables_dir))


def series_slot_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all series by shard slot, apply the command log to the slots it changes, and report each slot."""
    store = series_slots.series_slots(spark, work_path(spark, "series_slot_store"))
    series_slots.fill(store, tables.series_items(spark, tables_dir))
    series_slots.apply_commands(store, tables.series_commands(spark, tables_dir), 1)
    return series_slots.slot_report(store, 1)
