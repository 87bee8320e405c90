import datetime as dt

import pytest

from feedloom.operators import words as w
from feedloom.plans import word_jobs
from tests.oracle import duck, rows_of_spark, rows_of_sql

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, feed int, received_at timestamp, value string")


def at(batch, sec=1):
    return T0 + dt.timedelta(seconds=10 * batch + sec)


PHRASES = [
    (1, 1, at(0), "Word1 Word2 Word1"),
    (2, 2, at(0), "Word2 Word3"),
    (3, 1, at(1), "Word3 Word3"),
    (4, 2, at(2), "Word2"),
]


def by_batch(rows, value):
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 10
    out = {}
    for r in rows:
        out.setdefault(r.batch_id - base, {})[r.word] = getattr(r, value)
    return out


def test_tokens_keep_empty_tokens(spark):
    df = lines(spark, [(1, 1, T0, "a  b "), (2, 1, T0, ""), (3, 1, T0, "   "), (4, 1, T0, "x\ty\r")])
    got = {}
    for r in w.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.token))
    assert sorted(got[1]) == [(1, "a"), (2, ""), (3, "b"), (4, "")]
    assert got[2] == [(1, "")]
    assert sorted(got[3]) == [(1, ""), (2, ""), (3, ""), (4, "")]
    assert got[4] == [(1, "x\ty\r")]


def test_merged_counts_totals_and_snapshots(spark):
    df = lines(spark, PHRASES)
    merged = by_batch(w.merged_counts(df).collect(), "n")
    assert merged == {0: {"Word1": 2, "Word2": 2, "Word3": 1}, 1: {"Word3": 2}, 2: {"Word2": 1}}
    totals = by_batch(w.running_word_totals(w.batch_counts(df)).collect(), "total")
    assert totals == {0: {"Word1": 2, "Word2": 2, "Word3": 1}, 1: {"Word3": 3}, 2: {"Word2": 3}}
    snaps = by_batch(w.word_total_snapshots(df).collect(), "total")
    assert snaps == {
        0: {"Word1": 2, "Word2": 2, "Word3": 1},
        1: {"Word1": 2, "Word2": 2, "Word3": 3},
        2: {"Word1": 2, "Word2": 3, "Word3": 3},
    }
    top = [(r.rank, r.word, r.total) for r in w.top_words(df, 2).orderBy("rank").collect()]
    assert top == [(1, "Word2", 3), (2, "Word3", 3)]


def test_approx_top_words_within_bound(spark, sf001):
    df = word_jobs.tokenize(spark, sf001)
    n_tokens = df.count()
    exact = {r.word: r.total for r in w.top_words(word_jobs.tables.phrase_lines(spark, sf001), 10**6).collect()}
    approx = w.approx_top_words(word_jobs.tables.phrase_lines(spark, sf001), 100).collect()
    assert len(approx) == 100
    for r in approx:
        assert abs(r.est_total - exact[r.word]) <= 0.001 * n_tokens
    kth = sorted(exact.values(), reverse=True)[99]
    listed = {r.word for r in approx}
    for word, total in exact.items():
        if total > kth + 0.002 * n_tokens:
            assert word in listed


@pytest.mark.parametrize(
    "job,sql",
    [
        ("tokenize", word_jobs.TOKENIZE_SQL),
        ("word_counts", word_jobs.WORD_COUNTS_SQL),
        ("word_counts_merged", word_jobs.WORD_COUNTS_MERGED_SQL),
        ("running_word_totals", word_jobs.RUNNING_WORD_TOTALS_SQL),
        ("word_ranking", word_jobs.WORD_RANKING_SQL),
    ],
)
def test_word_jobs_match_sql(spark, sf001, job, sql):
    assert rows_of_spark(getattr(word_jobs, job)(spark, sf001)) == rows_of_sql(duck(sf001), sql)
