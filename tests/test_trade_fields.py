import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions import trade_fields as tf


def test_id_ticks_and_time_of_a_known_id(spark):
    df = spark.createDataFrame([("c232ab00-9414-11ec-b3c8-9f6bdeced846",), ("C232AB00-9414-11EC-B3C8-9F6BDECED846",)], "u string")
    rows = df.select(tf.uuid_ticks("u").alias("t"), tf.uuid_time("u").alias("at")).collect()
    for r in rows:
        assert r.t == 138648505420000000
        assert r.at == dt.datetime(2022, 2, 22, 19, 22, 22)


def test_tick_order_differs_from_text_order(spark):
    a, b = "ffffffff-9414-11ec-8000-000000000000", "00000000-9415-11ec-8000-000000000000"
    r = spark.createDataFrame([(a, b)], "a string, b string").select(
        tf.uuid_ticks("a").alias("ta"), tf.uuid_ticks("b").alias("tb")
    ).first()
    assert r.tb - r.ta == 1
    assert a > b


def test_non_v1_ids_give_null(spark):
    df = spark.createDataFrame(
        [("c232ab00-9414-41ec-b3c8-9f6bdeced846",), ("c232ab00-9414-11ec-b3c8",), ("",), ("not an id",)], "u string"
    )
    assert all(r.t is None for r in df.select(tf.uuid_ticks("u").alias("t")).collect())


def test_trade_problem_reasons(spark):
    good = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
    rows = [
        ("A", "Buy", 1, 1.0, "FTSE", good, None),
        ("A", "BUY", 1, 1.0, "FTSE", good, "unknown direction"),
        ("A", "Sell", 1, 1.0, "Eurex", good, "unknown exchange"),
        ("A", "Sell", None, 1.0, "OTC", good, "null quantity"),
        ("A", "Sell", 1, 1.0, "NASDAQ", "c232ab00-9414-11ec", "id is not a version-1 UUID"),
    ]
    df = spark.createDataFrame(rows, "symbol string, direction string, quantity int, price double, exchange string, timestamp string, want string")
    for r in df.select("want", tf.trade_problem().alias("got")).collect():
        assert r.want == r.got


@settings(max_examples=25, deadline=None)
@given(
    micros=st.integers(min_value=0, max_value=4_000_000_000_000_000),
    clock=st.integers(min_value=0, max_value=2**14 - 1),
    node=st.integers(min_value=0, max_value=2**48 - 1),
)
def test_time_based_id_round_trips(spark, micros, clock, node):
    ticks = micros * 10 + tf.UUID_EPOCH_TICKS
    r = (
        spark.range(1)
        .select(tf.time_based_id(F.lit(ticks), F.lit(clock), F.lit(node)).alias("u"))
        .select("u", tf.uuid_ticks("u").alias("t"), tf.uuid_time("u").alias("at"))
        .first()
    )
    assert r.t == ticks
    assert r.u == r.u.lower() and r.u[14] == "1" and r.u[19] in "89ab"
    assert r.at == dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
