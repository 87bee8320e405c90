"""Feed producers: the trade table keeps its rows and gains each published trade once."""

import json

from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.operators.trade_loads import TradeLoads
from feedloom.plans import generate_jobs
from feedloom.session import work_path
from feedloom.sources import tables
from feedloom.streaming.producer import _StoreAndPublish, produce_trades
from feedloom.streaming.sinks import EpochSink

ID = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
START = 1_700_000_000_000_000


def _table(spark) -> TradeLoads:
    root = work_path(spark, "producer")
    return TradeLoads("made_" + root.rsplit("-", 1)[-1], "trade", f"{root}/trade")


def _texts(rows) -> list[str]:
    return sorted(repr(tuple(r)) for r in rows)


def test_loads_are_replaced_and_rows_survive_a_new_catalog(spark):
    table = _table(spark)
    table.create(spark)
    assert table.read(spark).count() == 0
    old = [("A", "Buy", 1, 1.0, e, ID) for e in ("", "FTSE", "other")] + [(None, None, None, None, "FTSE", "x")]
    table.store(spark.createDataFrame(old, schemas.TRADE), "old")
    for quantity in (2, 3):
        table.store(spark.createDataFrame([("B", "Sell", quantity, 1.0, "EUREX", ID)], schemas.TRADE), "new")
    want = _texts([*old, ("B", "Sell", 3, 1.0, "EUREX", ID)])
    assert _texts(table.read(spark).collect()) == want
    again = TradeLoads(f"{table.namespace}_b", "trade", table.location)
    for _ in range(2):
        again.create(spark)
        assert _texts(again.read(spark).collect()) == want


def test_stream_resumes_and_ends_after_n_trades(spark):
    table, out = _table(spark), work_path(spark, "published")
    run = lambda **kw: produce_trades(spark, table, out, f"{out}/checkpoint", 95, 20, 11, START, "1 second", **kw)
    first = run(run_seconds=1).collect()
    assert len(first) < 95
    for _ in range(2):
        rows = run().collect()
        assert sorted(r.seq for r in rows) == list(range(95)) and set(first) <= set(rows)
        stored = [tuple(r[c] for c in schemas.TRADE_COLUMNS) for r in rows]
        assert all(json.loads(r.value) == dict(zip(schemas.TRADE_COLUMNS, s, strict=True)) for r, s in zip(rows, stored, strict=True))
        assert _texts(table.read(spark).collect()) == _texts(stored)
    replayed = spark.createDataFrame(rows).where("seq < 20").withColumn("quantity", F.col("quantity").cast("int"))
    load = next(r[0] for r in spark.table(table.table).where(F.col("timestamp") == min(rows).timestamp).select("load").collect())
    _StoreAndPublish(table, EpochSink(f"{out}/published"), "producer")(replayed, int(load.rsplit("-", 1)[-1]))
    assert _texts(table.read(spark).collect()) == _texts(stored)
    assert run().count() == 95


def test_registered_producers(spark, sf0001):
    stored = tables.trade_table(spark, sf0001)
    rows = generate_jobs.stream_store_and_publish(spark, sf0001).collect()
    assert len(rows) == stored.count() == len({r.timestamp for r in rows})
    assert not {r.timestamp for r in rows} & {r.timestamp for r in stored.collect()}
    table = _table(spark)
    table.create(spark)
    table.store(stored, "stored")
    for _ in range(2):
        lines = generate_jobs.trade_store_and_publish(spark, sf0001, n=50, table=table).collect()
        published = [tuple(json.loads(r.value)[c] for c in schemas.TRADE_COLUMNS) for r in lines]
        assert _texts(table.read(spark).collect()) == _texts([*stored.select(*schemas.TRADE_COLUMNS).collect(), *published])
