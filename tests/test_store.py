import datetime as dt

from pyspark.sql import functions as F

from feedloom.functions.trade_fields import uuid_time
from feedloom.operators import feed_trades as ft
from feedloom.plans import feed_jobs, store_jobs
from feedloom.plans.table_jobs import range_roundtrip
from feedloom.session import work_path
from feedloom.sources import tables

TRADE = "symbol string, direction string, quantity int, price double, exchange string, timestamp string"
ID = "c232ab00-9414-11ec-b3c8-9f6bdeced846"


def test_new_ids_are_unique_stable_and_timed(spark, sf001):
    a = feed_jobs.trade_id_assign(spark, sf001).collect()
    b = feed_jobs.trade_id_assign(spark, sf001).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    ids = [r.timestamp for r in a]
    assert len(set(ids)) == len(ids) > 0
    lines = tables.trade_lines(spark, sf001)
    received = {r.line_id: r.received_at for r in lines.select("line_id", "received_at").collect()}
    for r in a:
        assert r.id_time == received[r.line_id]
    old = {r[0] for r in lines.select(F.lower(F.get_json_object("value", "$.timestamp"))).collect()}
    old |= {r[0].lower() for r in tables.trade_table(spark, sf001).select("timestamp").collect()}
    assert not (set(ids) & old)


def test_ingest_keeps_one_row_per_key_and_replays(spark, sf0001):
    first = store_jobs.trade_json_ingest(spark, sf0001)
    keys = first.select("exchange", "direction", "symbol", "timestamp")
    assert keys.count() == keys.distinct().count()
    again = store_jobs.trade_json_ingest(spark, sf0001)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect()))
    stored = tables.trade_table(spark, sf0001)
    untouched = stored.join(ft.accepted(tables.trade_lines(spark, sf0001)).select("exchange", "direction", "symbol", "timestamp"),
                            ["exchange", "direction", "symbol", "timestamp"], "left_anti")
    assert untouched.select(*stored.columns).subtract(first.select(*stored.columns)).count() == 0


def test_range_roundtrip_discards_leftovers(spark):
    location = work_path(spark, "range")
    spark.range(5000, 5100).write.parquet(location)
    for _ in range(2):
        out = range_roundtrip(spark, location)
        stats = out.agg(F.count("*"), F.countDistinct("id"), F.sum("id")).first()
        assert tuple(stats) == (1100, 1000, 504450)


def test_seed_trades_add_rows(spark, sf0001):
    out = store_jobs.seed_trades_load(spark, sf0001)
    base = tables.trade_table(spark, sf0001).count()
    assert out.count() == base + 3
    seeds = out.where(F.col("symbol").isin("1", "2", "3")).select("symbol", uuid_time("timestamp").alias("t")).collect()
    assert len(seeds) == 3 and all(r.t is not None for r in seeds)
