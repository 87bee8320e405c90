"""Stores in blocks: loads change the right blocks only, and equal a replay of all writes."""

import binascii
import datetime as dt
import re

from pyspark.sql import functions as F

from feedloom import schemas
from feedloom.operators import series, series_slots, trade_blocks
from feedloom.operators.feed_trades import accepted_with_ids
from feedloom.plans import series_jobs, store_jobs
from feedloom.session import work_path
from feedloom.sources import tables
from tests.oracle import rows_of_spark

ID = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
LATER = "c232ab00-9614-11ec-b3c8-9f6bdeced846"
V1 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}", re.I)


def test_refresh_equals_a_replay_of_all_writes(spark, sf0001):
    stored, writes = tables.trade_table(spark, sf0001), tables.trade_writes(spark, sf0001)
    known = stored.select("timestamp").union(writes.select("timestamp"))
    key = lambda r: (r.exchange, r.direction, r.symbol, r.timestamp)
    table = {key(r): r for r in stored.collect()}
    log = [(r.written_at, 0, r.write_id, r) for r in writes.collect()]
    log += [(r.received_at, 1, r.line_id, r) for r in accepted_with_ids(tables.trade_lines(spark, sf0001), known).collect()]
    for *_, r in sorted(log, key=lambda entry: entry[:3]):
        table[key(r)] = r
    groups = {}
    for r in table.values():
        valid = None not in (r.quantity, r.price) and r.direction in ("Buy", "Sell") and r.exchange in ("EUREX", "FTSE", "NASDAQ")
        if valid and V1.fullmatch(r.timestamp):
            groups.setdefault((r.symbol, r.direction, r.exchange), []).append(r.quantity)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in store_jobs.trade_store_refresh(spark, sf0001).collect()}
    assert got == {g: (len(q), float(int(sum(q) / len(q)))) for g, q in groups.items()}


def test_a_write_leaves_other_exchanges_and_days_alone(spark):
    store = trade_blocks.trade_blocks(spark, work_path(spark, "blocks"))
    rows = [("A", "Buy", 1, 1.0, e, i) for e in ("FTSE", "EUREX", "", "other") for i in (ID, LATER, "no id")]
    trade_blocks.fill(store, spark.createDataFrame(rows, schemas.TRADE))
    write = spark.createDataFrame([("A", "Buy", 9, 1.0, "FTSE", ID, 1), ("B", "Buy", None, 1.0, "FTSE", ID, 2)],
                                  schemas.TRADE_DDL + ", n int")
    files = lambda: {r[0] for r in store.read().select(F.input_file_name()).distinct().collect()}
    before = files()
    for _ in range(2):  # a repeated load changes nothing
        trade_blocks.apply_writes(store, write, ["n"], 1)
        assert len(before - files()) == len(files() - before) == 1
        want = [r for r in rows if r[4:] != ("FTSE", ID)] + [("A", "Buy", 9, 1.0, "FTSE", ID), ("B", "Buy", None, 1.0, "FTSE", ID)]
        assert sorted(map(repr, map(tuple, store.read().drop("block").collect()))) == sorted(map(repr, want))
        means = {tuple(r) for r in trade_blocks.mean_quantities(store).collect()}
        assert means == {("A", "Buy", "FTSE", 2, 5.0), ("A", "Buy", "EUREX", 2, 1.0)}
        assert store.read_derived("invalid").where("reason = 'null quantity'").count() == 1


def _slot(collection: str, key: str) -> int:
    name = collection or key
    tag = re.match(r"[^{]*\{([^}]+)\}", name)
    return binascii.crc_hqx((tag[1] if tag else name).encode(), 0) % 16384


def _slots_by_replay(items, commands) -> set[tuple]:
    """(slot, series, items, rewritten) from a plain replay of the commands."""
    item = lambda r: (r["date"], r["value"], tuple(sorted((r["params"] or {}).items())))
    store, rewritten = {}, set()
    for r in items:
        store.setdefault((r.collection, r.key), set()).add(item(r))
    before = set(store)
    for c in sorted(commands, key=lambda c: (c.issued_at, c.put_id)):
        covers = lambda s, c=c: s[0] == c.collection and c.key in (None, s[1])
        if c.op == "put":
            store[c.collection, c.key] = {item(i) for i in c["items"] or []}
            rewritten.add(_slot(c.collection, c.key))
        else:
            rewritten |= {_slot(*s) for s in before if covers(s)}
            store = {s: found for s, found in store.items() if not covers(s)}
    held = {s: found for s, found in store.items() if found}
    count = lambda slot: [len(found) for s, found in held.items() if _slot(*s) == slot]
    return {(slot, len(count(slot)), sum(count(slot)), slot in rewritten) for slot in {_slot(*s) for s in before | set(held)}}


def test_slot_store_equals_a_replay(spark, sf001):
    want = _slots_by_replay(tables.series_items(spark, sf001).collect(), tables.series_commands(spark, sf001).collect())
    assert {tuple(r) for r in series_jobs.series_slot_store(spark, sf001).collect()} == want


def test_commands_empty_fill_and_spare_slots(spark):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    item = (day, 1.0, {"a": 1.0})
    items = spark.createDataFrame([("", k, *item) for k in ("{t}x", "{t}y", "gone", "kept", "kept")] + [("c", "k", *item)],
                                  schemas.SERIES_ITEM)
    commands = spark.createDataFrame(
        [(1, at, "delete", "", "gone", None), (2, at, "delete", "", "never there", None), (3, at, "put", "", "{t}x", [item, item]),
         (4, at, "delete", "c", None, None), (5, at, "put", "new", "k", [item])], schemas.SERIES_COMMAND)
    store = series_slots.series_slots(spark, work_path(spark, "slots"))
    series_slots.fill(store, items)
    for _ in range(2):  # a repeated load changes nothing
        series_slots.apply_commands(store, commands, 1)
        assert {tuple(r) for r in series_slots.slot_report(store, 1).collect()} == _slots_by_replay(items.collect(), commands.collect())
        stored = series.distinct_items(store.read().drop("block"))
        assert rows_of_spark(stored) == rows_of_spark(series.apply_commands(items, commands))
