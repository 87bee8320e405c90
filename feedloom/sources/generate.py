"""Seeded synthetic trades, phrases and daily series, generated in parallel.

Every random draw is a hash of (seed, row, field), so a row's values do not
depend on how the work is split into partitions or tasks, and the same
arguments always give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions import trade_fields as tf

# The generator's fixed domains: seven symbols, the two directions, the three exchanges.
SYMBOLS = ("UBSN", "CSGN", "AAPL", "GOOG", "MSFT", "ACN", "AGN")
DEFAULT_PARAM_NAMES = ("P1", "P2", "P3", "P4", "P5", "P6", "P7")

_TWO_POW_53 = float(2**53)


def draw(seed: int, *parts: Column | str) -> Column:
    """A 64-bit hash of the seed and the given parts."""
    cols = [F.lit(seed)] + [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.xxhash64(*cols)


def uniform_int(h: Column, k: int) -> Column:
    """An integer uniform over 0..k-1 from a hash."""
    return F.pmod(h, F.lit(k)).cast("int")


def uniform_unit(h: Column) -> Column:
    """A double uniform over [0, 1) from a hash (its top 53 bits)."""
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def pick(values: tuple[str, ...], h: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), uniform_int(h, len(values)) + 1)


def trade_columns(seq: Column, seed: int, t0_micros: int) -> list[Column]:
    """The generated trade for row number ``seq``, as columns.

    Symbols, directions and exchanges are uniform over their domains, quantity
    over 1..99 and price over [1, 999).  The id takes the time ``t0`` plus
    ``seq`` ticks of 100 ns, so ids of distinct rows differ; clock sequence and
    node come from the seed.
    """
    return [
        seq.alias("seq"),
        pick(SYMBOLS, draw(seed, seq, "symbol")).alias("symbol"),
        pick(tf.DIRECTIONS, draw(seed, seq, "direction")).alias("direction"),
        (uniform_int(draw(seed, seq, "quantity"), 99) + 1).cast("int").alias("quantity"),
        (F.lit(1.0) + F.lit(998.0) * uniform_unit(draw(seed, seq, "price"))).cast("decimal(38,18)").alias("price"),
        pick(tf.EXCHANGES, draw(seed, seq, "exchange")).alias("exchange"),
        tf.time_based_id(
            F.lit(t0_micros * 10 + tf.UUID_EPOCH_TICKS) + seq,
            draw(seed, F.lit("clock")),
            draw(seed, F.lit("node")).bitwiseOR(F.lit(0x010000000000)),
        ).alias("timestamp"),
    ]


def trades(spark: SparkSession, n: int, seed: int, t0_micros: int) -> DataFrame:
    """``n`` random trades, ``seq`` 0..n-1, with distinct version-1 ids at or after ``t0``."""
    return spark.range(n).select(*trade_columns(F.col("id"), seed, t0_micros))


def phrases(spark: SparkSession, n: int, seed: int, max_words: int = 9, vocabulary: int = 9) -> DataFrame:
    """``n`` lines of 1..max_words words ``Word1``..``Word<vocabulary>`` joined by single spaces."""
    line = F.col("id")
    m = uniform_int(draw(seed, line, "m"), max_words) + 1
    words = F.transform(
        F.sequence(F.lit(1), m),
        lambda i: F.concat(F.lit("Word"), (uniform_int(draw(seed, line, i.cast("string")), vocabulary) + 1).cast("string")),
    )
    return spark.range(n).select(line.alias("line_id"), F.array_join(words, " ").alias("value"))


def daily_series(
    keys: DataFrame,
    start: dt.date,
    end: dt.date,
    seed: int,
    names: tuple[str, ...] = DEFAULT_PARAM_NAMES,
) -> DataFrame:
    """One item per day in ``[start, end)`` for each (collection, key) row of ``keys``.

    ``value`` and each named parameter are uniform in [0, 1).  Equal dates give
    no rows; ``start`` after ``end`` is an error.
    """
    if start > end:
        raise ValueError(f"start {start} lies after end {end}")
    if start == end:
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    # A few keys stand for very many rows, so they are dealt over all cores before they become days.
    dealt = keys.repartition(4 * keys.sparkSession.sparkContext.defaultParallelism)
    per_day = dealt.select("collection", "key", F.explode(days).alias("date"))
    ident = [F.col("collection"), F.col("key"), F.col("date").cast("string")]
    params = F.map_from_arrays(F.array(*[F.lit(nm) for nm in names]), F.array(*[uniform_unit(draw(seed, *ident, F.lit(nm))) for nm in names]))
    return per_day.select(
        "collection", "key", "date", uniform_unit(draw(seed, *ident, F.lit("value"))).alias("value"),
        params.alias("params"),
    )
