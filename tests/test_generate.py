import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedloom.functions import trade_fields as tf
from feedloom.functions.trade_json import decode_trades, trade_json
from feedloom.sources import generate


def test_trades_are_deterministic_bounded_and_decodable(spark):
    a = generate.trades(spark, 5000, 7, 1_700_000_000_000_000)
    b = generate.trades(spark, 5000, 7, 1_700_000_000_000_000).repartition(7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    stats = a.agg(
        F.min("quantity"), F.max("quantity"), F.min("price"), F.max("price"), F.countDistinct("timestamp"),
        F.min(tf.uuid_time("timestamp")), F.countDistinct("symbol"),
    ).first()
    assert stats[0] >= 1 and stats[1] <= 99 and stats[2] >= 1 and stats[3] < 999
    assert stats[4] == 5000 and stats[6] == 7
    assert stats[5] >= dt.datetime(2023, 11, 14, 22, 13, 20)
    lines = a.select(F.col("seq").alias("line_id"), trade_json().alias("value"))
    assert decode_trades(lines).where("accepted").count() == 5000


def test_phrases_follow_the_domain(spark):
    rows = generate.phrases(spark, 2000, 3).collect()
    for r in rows:
        words = r.value.split(" ")
        assert 1 <= len(words) <= 9
        assert all(w[:4] == "Word" and w[4:] in "123456789" and len(w) == 5 for w in words)
    lengths = {len(r.value.split(" ")) for r in rows}
    assert lengths == set(range(1, 10))


def test_daily_series_spans_and_errors(spark):
    keys = spark.createDataFrame([("", "k"), ("c", "n")], "collection string, key string")
    out = generate.daily_series(keys, dt.date(2020, 2, 28), dt.date(2020, 3, 1), 1)
    rows = out.collect()
    assert sorted((r.key, r.date) for r in rows) == [("k", dt.date(2020, 2, 28)), ("k", dt.date(2020, 2, 29)),
                                                    ("n", dt.date(2020, 2, 28)), ("n", dt.date(2020, 2, 29))]
    assert all(0 <= r.value < 1 and set(r.params) == set(generate.DEFAULT_PARAM_NAMES) for r in rows)
    assert generate.daily_series(keys, dt.date(2020, 1, 1), dt.date(2020, 1, 1), 1).count() == 0
    with pytest.raises(ValueError):
        generate.daily_series(keys, dt.date(2020, 1, 2), dt.date(2020, 1, 1), 1)


def test_series_of_few_keys_are_made_on_all_cores(spark):
    keys = spark.range(400).selectExpr("'c' AS collection", "string(id) AS key").distinct()
    out = generate.daily_series(keys, dt.date(2020, 1, 1), dt.date(2020, 1, 3), 1)
    tasks = out.select("key", F.spark_partition_id().alias("task")).distinct()
    assert tasks.select("task").distinct().count() >= spark.sparkContext.defaultParallelism
