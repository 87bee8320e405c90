"""Plan shape: table jobs stay in the JVM, lookups prune partitions, checks reach the scan."""

import contextlib
import io
import re

import pytest

from feedloom.operators import tables as tbl
from feedloom.operators import trades as ops
from feedloom.plans import feed_jobs, series_jobs, trade_table_jobs, word_jobs
from feedloom.session import work_path
from feedloom.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [
        trade_table_jobs.quantity_sum_count, trade_table_jobs.trades_all, trade_table_jobs.trades_to_json,
        trade_table_jobs.trade_id_time, trade_table_jobs.price_conversion, feed_jobs.trades_from_json,
        feed_jobs.trade_feed_quality, feed_jobs.avg_by_symbol_direction, feed_jobs.trade_daily_series,
        word_jobs.tokenize, word_jobs.word_counts_merged, word_jobs.word_ranking, word_jobs.approx_word_ranking_topk,
        series_jobs.series_distinct,
        series_jobs.series_gap_report, series_jobs.item_set_get, series_jobs.key_shard_report,
    ],
)
def test_table_jobs_have_no_python(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_exchange_lookup_prunes_partitions(spark, sf0001):
    path = work_path(spark, "store")
    tbl.write_trade_store(tables.trade_table(spark, sf0001), path)
    store = tbl.read_trade_store(spark, path)
    rows = ops.valid_trades(store).where("exchange = 'FTSE' AND direction = 'Sell'")
    text = plan_text(rows)
    assert re.search(r"PartitionFilters: \[[^\n]*exchange[^\n]*= FTSE\)", text)
    assert "EqualTo(direction,Sell)" in text


def test_validity_checks_reach_the_scan(spark, sf0001):
    text = plan_text(ops.valid_trades(tables.trade_table(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(symbol)" in text
    assert "In(direction, [Buy,Sell])" in text


def test_small_feed_scans_are_spread_over_all_cores(spark, sf0001):
    from feedloom import schemas
    from feedloom.session import table_path

    raw = spark.read.schema(schemas.FEED_LINE).parquet(table_path(sf0001, "trade_lines"))
    spread = tables.spread(raw)
    cores = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        assert spread.rdd.getNumPartitions() == cores
    assert sorted(map(repr, spread.collect())) == sorted(map(repr, raw.collect()))
    many = raw.repartition(cores * 2)
    assert tables.spread(many) is many
