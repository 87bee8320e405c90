"""Rules of the trade store that single rows can break: ids, keys, line endings and large prices."""

from pyspark.sql import functions as F

from feedloom.functions.series_keys import glob_to_regex
from feedloom.functions.trade_fields import is_v1_uuid
from feedloom.functions.trade_json import decode_trades
from feedloom.operators import feed_trades as ft
from feedloom.operators import tables as tbl
from feedloom.schemas import TRADE
from feedloom.session import work_path


def _lines(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    return rows.select("line_id", F.lit(1).alias("feed"), F.timestamp_seconds(F.lit(1_780_000_000)).alias("received_at"), "value")


def test_ingesting_lines_again_changes_nothing(spark):
    lines = _lines(spark, ['{"symbol":"A","price":1}', '{"symbol":"B"}', '{"symbol":"A","price":1}'])
    stored = spark.createDataFrame([], TRADE)
    tables = []
    for _ in range(3):
        stored = tbl.materialize(ft.ingest(stored, ft.accepted_with_ids(lines, stored, again=True)), work_path(spark, "again"))
        tables.append(sorted(stored.collect()))
    assert len(tables[0]) == 3 and tables[0] == tables[1] == tables[2]


def test_new_ids_avoid_any_number_of_old_ones(spark):
    lines, known = _lines(spark, ["{}"]), None
    for n in range(1, 14):
        new = ft.accepted_with_ids(lines, known).select("timestamp")
        known = tbl.materialize(new if known is None else known.union(new), work_path(spark, "ids"))
        assert known.distinct().count() == n


def test_empty_exchange_survives_the_store(spark):
    rows = [("A", "Buy", 1, 1.0, "", "t1"), ("A", "Buy", 1, 1.0, "FTSE", "t2")]
    path = work_path(spark, "store")
    tbl.write_trade_store(spark.createDataFrame(rows, TRADE), path)
    assert sorted(map(tuple, tbl.read_trade_store(spark, path).collect())) == rows


def test_text_after_the_object_is_rejected(spark):
    good = '{"symbol":"A"}'
    values = [good, f" {good} ", f"{good} junk", good * 2, f"{good},", f"{good},1", f"{good}]", f"{good},5] ", "", f"{good}\n"]
    accepted = decode_trades(_lines(spark, values)).where("accepted").select("line_id").collect()
    assert sorted(r[0] for r in accepted) == [0, 1, 9]


def test_patterns_match_whole_texts(spark):
    uuid = "00000000-5a20-11f1-8c3d-02a4c6e81357"
    df = spark.createDataFrame([(uuid,), (uuid + "\n",), (uuid + "0",)], "id string")
    assert [r[0] for r in df.select(is_v1_uuid("id")).collect()] == [True, False, False]
    cases = [("ab", "ab", True), ("ab", "ab\n", False), (r"[\]]", "]", True), ("[c-a]", "b", True), ("a[]b", "ab", False), ("[^a]", "b", True), ("a*[0-9]", "a\n7", True)]
    for glob, name, matches in cases:
        assert spark.createDataFrame([(name,)], "n string").where(F.col("n").rlike(glob_to_regex(glob))).count() == matches, glob


def test_large_prices_have_means(spark):
    trades = ft.accepted(_lines(spark, ['{"price":90000000000000000000}', '{"price":90000000000000000000}', '{"price":30000000000000000000}', '{"symbol":"B","price":0.1}', '{"symbol":"B","price":0.2}']))
    assert {r["symbol"]: r["avg_price"] for r in ft.avg_price_by_symbol(trades).collect()} == {"": 7e19, "B": 0.15}
    assert {r["avg_price"] for r in ft.avg_by_symbol_direction(trades).collect()} == {7e19, 0.15}
    assert {r["value"] for r in ft.daily_series(trades).collect()} == {7e19, 0.15}


def test_running_means_of_large_and_negative_prices(spark):
    prices = [("A", "90000000000000000000"), ("A", "90000000000000000000"), ("A", "-60000000000000000000.5"), ("B", "0.1"), ("B", "-0.4"), ("B", "0.000000000000000003")]
    rows = [(i, i, symbol, price) for i, (symbol, price) in enumerate(prices)]
    trades = spark.createDataFrame(rows, "line_id long, received_at long, symbol string, price string").withColumn("price", F.col("price").cast("decimal(38,18)"))
    means = {r["line_id"]: r["avg_price"] for r in ft.running_avg_price(trades).collect()}
    assert means == {0: 9e19, 1: 9e19, 2: 4e19, 3: 0.1, 4: -0.15, 5: -0.099999999999999999}
