"""Jobs compared with their reference SQL (DuckDB over the same Parquet tables)."""

import pytest

from feedloom.plans import series_jobs, store_jobs, stream_jobs, table_jobs, trade_table_jobs
from feedloom.session import work_path
from tests.oracle import duck, rows_of_spark, rows_of_sql

CASES = [
    (trade_table_jobs.trade_id_time, trade_table_jobs.TRADE_ID_TIME_SQL),
    (trade_table_jobs.trades_clustered_order, trade_table_jobs.TRADES_CLUSTERED_ORDER_SQL),
    (trade_table_jobs.trades_by_exchange, trade_table_jobs.TRADES_BY_EXCHANGE_SQL),
    (trade_table_jobs.trades_by_exchange_direction, trade_table_jobs.TRADES_BY_EXCHANGE_DIRECTION_SQL),
    (store_jobs.trade_upsert, store_jobs.TRADE_UPSERT_SQL),
    (store_jobs.trade_table_overwrite_append, store_jobs.TRADE_TABLE_OVERWRITE_APPEND_SQL),
    (series_jobs.series_delete, series_jobs.SERIES_DELETE_SQL),
    (series_jobs.date_spine, series_jobs.DATE_SPINE_SQL),
    (series_jobs.series_distinct, series_jobs.SERIES_DISTINCT_SQL),
    (series_jobs.series_names, series_jobs.SERIES_NAMES_SQL),
    (series_jobs.series_put, series_jobs.SERIES_PUT_SQL),
    (series_jobs.series_put_many, series_jobs.SERIES_PUT_MANY_SQL),
    (series_jobs.series_commands_apply, series_jobs.SERIES_COMMANDS_APPLY_SQL),
    (trade_table_jobs.trades_typed, trade_table_jobs.TRADES_TYPED_SQL),
    (series_jobs.keys_by_pattern, series_jobs.KEYS_BY_PATTERN_SQL),
    (stream_jobs.feed_line_landing, stream_jobs.FEED_LINE_LANDING_SQL),
    (stream_jobs.stream_micro_batches, stream_jobs.STREAM_MICRO_BATCHES_SQL),
    (stream_jobs.stream_word_counts, stream_jobs.STREAM_WORD_COUNTS_SQL),
    (stream_jobs.stream_word_totals, stream_jobs.STREAM_WORD_TOTALS_SQL),
    (stream_jobs.stream_word_ranking, stream_jobs.STREAM_WORD_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert rows_of_spark(job(spark, sf001)) == rows_of_sql(duck(sf001), sql)


def test_range_roundtrip_matches_reference_sql(spark, sf001):
    location = work_path(spark, "range")
    spark.range(7).write.parquet(location)
    got = rows_of_spark(table_jobs.range_roundtrip(spark, location))
    assert got == rows_of_sql(duck(sf001), table_jobs.RANGE_ROUNDTRIP_SQL)
