import datetime as dt

from feedloom.operators.series import distinct_items, fill_gaps
from feedloom.plans import series_jobs
from feedloom.schemas import SERIES_ITEM
from feedloom.sources import tables


def test_last_items_are_carried_over_missing_days(spark):
    day = lambda d: dt.date(2024, 2, d)
    a, b = {"x": 1.0, "y": 2.0}, {"y": 2.0, "x": 1.0}
    rows = [("", "k", day(26), 1.0, a), ("", "k", day(26), 1.0, b), ("", "k", day(26), 2.0, a), ("", "k", day(29), 3.0, {}), ("c", "k", day(1), 4.0, {})]
    found = fill_gaps(spark.createDataFrame(rows, SERIES_ITEM)).collect()
    days = sorted((r["collection"], r["date"].day, r["value"], r["filled"]) for r in found)
    carried = [("", d, v, d > 26) for d in (26, 27, 28) for v in (1.0, 2.0)]
    assert days == [*carried, ("", 29, 3.0, False), ("c", 1, 4.0, False)]


def test_gaps_and_items_add_up(spark, sf0001):
    filled = series_jobs.series_gap_fill(spark, sf0001)
    assert filled.where("not filled").count() == distinct_items(tables.series_items(spark, sf0001)).count()
    days = filled.where("filled").select("collection", "key", "date").distinct()
    gaps = series_jobs.series_gap_report(spark, sf0001).select("collection", "key", "date")
    assert days.exceptAll(gaps).count() == gaps.exceptAll(days).count() == 0
