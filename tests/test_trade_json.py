from decimal import Decimal

from pyspark.sql import functions as F

from feedloom.functions.trade_json import decode_trades, trade_json

GOOD_ID = "c232ab00-9414-11ec-b3c8-9f6bdeced846"


def decode(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    return {r.line_id: r for r in decode_trades(df).collect()}


def test_missing_fields_take_defaults(spark):
    r = decode(spark, ["{}"])[0]
    assert r.accepted
    assert (r.symbol, r.direction, r.quantity, r.price, r.exchange, r.timestamp) == ("", "Buy", 0, Decimal(0), "EUREX", None)


def test_rejected_lines(spark):
    # Malformed and out-of-domain lines, made up for the test.
    bad = [
        "", "   ", "{bad", "null", '[{"symbol":"A"}]', '{"symbol":"A","x":1}', "{'symbol':'A'}",
        '{"symbol":null}', '{"direction":"buy"}', '{"quantity":"28"}', '{"quantity":28.7}', '{"quantity":28.0}',
        '{"quantity":3000000000}', '{"symbol":336}', '{"exchange":"Eurex"}', '{"timestamp":"c232ab00-9414-11ec"}',
        '{"price":"1,5"}', '{"price":"abc"}', '{"symbol":"A","symbol":"B"}', '{"price":true}', '{"symbol":{"a":1}}',
    ]
    out = decode(spark, bad)
    for i, line in enumerate(bad):
        r = out[i]
        assert not r.accepted, line
        assert r.reason is not None and r.symbol is None and r.price is None, line


def test_accepted_values(spark):
    lines = [
        '{"price":"1.5"}',
        '{"price":121.2794234355803411062879604287445545196533203125}',
        f'{{"exchange": "FTSE", "timestamp": "{GOOD_ID}", "symbol": " caf\\u00e9", "direction": "Sell", "price": 2, "quantity": -3}}',
        '{"price":1e2}',
    ]
    out = decode(spark, lines)
    assert all(out[i].accepted for i in range(len(lines)))
    assert out[0].price == Decimal("1.500000000000000000")
    assert out[1].price == Decimal("121.279423435580341106")
    r = out[2]
    assert (r.symbol, r.direction, r.quantity, r.exchange, r.timestamp) == (" café", "Sell", -3, "FTSE", GOOD_ID)
    assert out[3].price == Decimal(100)


def test_encoded_trades_decode_back(spark):
    rows = [("A", "Buy", 5, 380.2177050355, "FTSE", GOOD_ID), ('q"uote\\', "Sell", 0, 0.0, "NASDAQ", GOOD_ID)]
    df = spark.createDataFrame(rows, "symbol string, direction string, quantity int, price double, exchange string, timestamp string")
    lines = df.select(F.monotonically_increasing_id().alias("line_id"), trade_json().alias("value"), "*")
    back = decode_trades(lines.select("line_id", "value")).join(lines.withColumnRenamed("price", "p0"), "line_id")
    for r in back.collect():
        assert r.accepted
        assert float(r.price) == r.p0
        assert "\n" not in r.value


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=20, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.text(max_size=12),
            st.sampled_from(["Buy", "Sell"]),
            st.integers(min_value=-(2**31), max_value=2**31 - 1),
            # prices with at most 10 decimal places, as stored prices carry
            st.decimals(min_value=-10**9, max_value=10**9, places=10).map(float),
            st.sampled_from(["EUREX", "FTSE", "NASDAQ"]),
        ),
        min_size=1,
        max_size=8,
    )
)
def test_decoding_inverts_encoding(spark, rows):
    data = [(i, s, d, q, p, e, GOOD_ID) for i, (s, d, q, p, e) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "line_id long, symbol string, direction string, quantity int, price double, exchange string, timestamp string"
    )
    lines = df.select("line_id", trade_json().alias("value"))
    back = {r.line_id: r for r in decode_trades(lines).collect()}
    for i, s, d, q, p, e, t in data:
        r = back[i]
        assert r.accepted, (r.value, r.reason)
        assert (r.symbol, r.direction, r.quantity, r.exchange, r.timestamp) == (s, d, q, e, t)
        assert float(r.price) == p
