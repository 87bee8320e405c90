import datetime as dt

from feedloom.operators.trade_versions import lookup_as_of
from feedloom.plans import trade_table_jobs
from tests.oracle import duck, rows_of_spark, rows_of_sql

ID = "5f3c1e00-4797-11f1-8000-00000000000{}"


def test_lookups_equal_a_join_with_all_versions(spark, sf0001):
    answers = trade_table_jobs.trade_lookup_as_of(spark, sf0001)
    assert rows_of_spark(answers) == rows_of_sql(duck(sf0001), trade_table_jobs.TRADE_LOOKUP_AS_OF_SQL)


def test_a_null_price_hides_a_trade_until_it_is_mended(spark):
    at = lambda second: dt.datetime(2026, 5, 4, 0, 0, second)
    trade = "symbol string, direction string, quantity int, price double, exchange string, timestamp string"
    stored = spark.createDataFrame([("A", "Buy", 5, 1.0, "FTSE", ID.format(1)), ("A", "Sell", 7, 1.0, "FTSE", ID.format(2))], trade)
    key = ("FTSE", ID.format(1))
    log = [(1, at(10), "A", "Buy", 5, None, *key), (2, at(20), "A", "Buy", 6, 1.0, *key), (3, at(20), "A", "Buy", 8, 2.0, *key), (4, at(30), "B", "Buy", 1, 1.0, "FTSE", ID.format(3))]
    writes = spark.createDataFrame(log, f"write_id long, written_at timestamp, {trade}")
    asked = [(second, at(second), "FTSE", None, None) for second in (0, 9, 10, 19, 20, 30)] + [(50, at(50), "FTSE", "Buy", "A"), (51, at(50), None, None, None), (52, at(50), None, "Buy", None), (53, at(50), "EUREX", None, None)]
    requests = spark.createDataFrame(asked, "request_id long, requested_at timestamp, exchange string, direction string, symbol string")
    answers, rejected = lookup_as_of(stored, writes, requests)
    found = {r["request_id"]: (r["n_trades"], r["quantity_sum"]) for r in answers.collect()}
    assert found == {0: (2, 12), 9: (2, 12), 10: (1, 7), 19: (1, 7), 20: (2, 15), 30: (3, 16), 50: (1, 8), 51: (3, 16), 53: (0, 0)}
    assert [(r["request_id"], r["reason"]) for r in rejected.collect()] == [(52, "direction without exchange")]
