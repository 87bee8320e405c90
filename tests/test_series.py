import binascii
import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.functions.series_keys import glob_to_regex, key_slot
from feedloom.operators import series as ser
from feedloom.plans import series_jobs
from tests.oracle import duck, rows_of_spark, rows_of_sql

ITEMS = "collection string, key string, date date, value double, params map<string,double>"
D = dt.date


def items(spark, rows):
    return spark.createDataFrame(rows, ITEMS)


def test_key_slots_match_crc16(spark):
    names = ["N1", "N2", "N3", "N4", "{mykey}.N1", "{mykey}.N7", "a{}b}", "{a{b}", "", "café{x}", "{", "}{"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.slot for r in df.select("name", key_slot("name").alias("slot")).collect()}
    assert got["N1"] == 2225 and got["N2"] == 14546 and got["N3"] == 10483 and got["N4"] == 6164
    assert got["{mykey}.N1"] == got["{mykey}.N7"] == 14687
    for n in names:
        start = n.find("{")
        end = n.find("}", start + 1) if start >= 0 else -1
        hashed = n[start + 1:end] if start >= 0 and end > start + 1 else n
        assert got[n] == binascii.crc_hqx(hashed.encode("utf-8"), 0) % 16384, n


def test_glob_patterns(spark):
    names = ["bucket:1", "bucket:", "Bucket:1", "xbucket:1", "{g1}.n1", "a?b", "ab", "a.b", "axb", "a[b"]
    df = spark.createDataFrame([(n,) for n in names], "name string")

    def match(p):
        return sorted(r.name for r in df.where(F.col("name").rlike(glob_to_regex(p))).collect())

    assert match("bucket:*") == ["bucket:", "bucket:1"]
    assert match("{g1}.*") == ["{g1}.n1"]
    assert match("a?b") == ["a.b", "a?b", "a[b", "axb"]
    assert match("a\\?b") == ["a?b"]
    assert match("a[.x]b") == ["a.b", "axb"]
    assert match("a[^.x]b") == ["a?b", "a[b"]
    assert match("[a-b]*") == sorted(n for n in names if n[:1] in "ab")


def test_date_spine_and_gaps(spark):
    df = items(spark, [("", "k", D(2020, 2, 28), 0.1, {}), ("", "k", D(2020, 3, 3), 0.2, {}), ("c", "k", D(2021, 1, 1), 0.3, {})])
    spine = sorted((r.key, r.date) for r in ser.date_spine(df, D(2020, 3, 1)).where("collection = ''").collect())
    assert spine == [("k", D(2020, 2, 28)), ("k", D(2020, 2, 29))]
    with pytest.raises(Exception):
        ser.date_spine(df, D(2020, 3, 1)).collect()
    gaps = sorted(r.date for r in ser.gaps(df).collect())
    assert gaps == [D(2020, 2, 29), D(2020, 3, 1), D(2020, 3, 2)]


def test_items_are_sets(spark):
    df = items(spark, [
        ("", "k", D(2020, 1, 1), 0.5, {"a": 1.0, "b": 2.0}),
        ("", "k", D(2020, 1, 1), 0.5, {"b": 2.0, "a": 1.0}),
        ("", "k", D(2020, 1, 1), 0.6, {"a": 1.0}),
    ])
    assert ser.distinct_items(df).count() == 2
    assert ser.distinct_items(ser.distinct_items(df)).count() == 2
    assert ser.names(df).first().n_items == 2


def test_put_replaces_whole_series_and_commands_apply_in_order(spark):
    store = items(spark, [("c", "k", D(2020, 1, d), 0.1 * d, {}) for d in range(1, 6)] + [("", "top", D(2020, 1, 1), 0.0, {})])
    t = dt.datetime(2024, 1, 1)
    item = "struct<date:date,value:double,params:map<string,double>>"
    cmds = spark.createDataFrame(
        [
            (1, t, "put", "c", "k", [(D(2021, 1, 1), 1.0, {}), (D(2021, 1, 2), 2.0, {}), (D(2021, 1, 2), 2.0, {})]),
            (2, t, "delete", "c", None, None),
            (3, t + dt.timedelta(seconds=1), "put", "c", "new", [(D(2022, 1, 1), 3.0, {})]),
            (4, t, "delete", "", "missing", None),
        ],
        f"put_id long, issued_at timestamp, op string, collection string, key string, items array<{item}>",
    )
    after_put = ser.put(store, cmds)
    assert sorted((r.key, r.date) for r in after_put.where("collection = 'c'").collect()) == [
        ("k", D(2021, 1, 1)), ("k", D(2021, 1, 2)), ("new", D(2022, 1, 1))
    ]
    after_delete = ser.delete(store, cmds)
    assert [r.key for r in after_delete.collect()] == ["top"]
    applied = sorted((r.collection, r.key, r.date) for r in ser.apply_commands(store, cmds).collect())
    assert applied == [("", "top", D(2020, 1, 1)), ("c", "new", D(2022, 1, 1))]


@pytest.mark.parametrize(
    "job,sql", [("item_set_get", series_jobs.ITEM_SET_GET_SQL), ("series_gap_report", series_jobs.SERIES_GAP_REPORT_SQL)]
)
def test_series_jobs_match_sql(spark, sf001, job, sql):
    assert rows_of_spark(getattr(series_jobs, job)(spark, sf001)) == rows_of_sql(duck(sf001), sql)


def test_slot_report_laws(spark, sf001):
    rows = series_jobs.slot_skew_report(spark, sf001).collect()
    store = series_jobs.tables.series_items(spark, sf001)
    assert sum(r.n_rows for r in rows) == store.count()
    assert sum(r.n_names for r in rows) == ser.top_level_names(store).count()
