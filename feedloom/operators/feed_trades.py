"""Operators over decoded trade feed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.text import batch_id
from feedloom.functions.trade_fields import decimal_to_double, uuid_time
from feedloom.functions.trade_json import PRICE_DOUBLE, accepted_trades, decode_trades
from feedloom.operators.ordered import running_totals
from feedloom.operators.trade_store import assign_missing_ids, upsert
from feedloom.operators.tables import materialize
from feedloom.schemas import TRADE_COLUMNS, TRADE_KEY
from feedloom.session import work_path

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def mean_price(price: Column | str = "price") -> Column:
    """Exact mean price of a group as a double.

    Sums with 18 places end at 10^20.  Larger ones are taken with 6 places, which is
    more than a double can tell apart at that size.
    """
    exact, n = F.col(price) if isinstance(price, str) else price, F.count(F.lit(1))
    return F.coalesce(exact_mean(F.try_sum(exact), n), exact_mean(F.sum(exact.cast("decimal(28,6)")), n))


#: Sums under 10 are multiplied by this before they are divided, since a quotient keeps a fixed number of places.
_SCALE = 13


def exact_mean(total: Column, count: Column) -> Column:
    """The double nearest to the mean of exact decimals: their decimal quotient, rounded once.

    The fewer digits a sum has before the point, the more places its quotient gets.
    """
    n = count.cast("decimal(20,0)")
    scaled = total.try_cast("decimal(19,18)") * F.lit(10**_SCALE).cast("decimal(14,0)") / n
    # The text of a decimal under 10^-6 may have an exponent of its own.
    small = F.when(F.abs(scaled) >= 1, F.concat(scaled.cast("string"), F.lit(f"E-{_SCALE}")).cast("double"))
    return F.coalesce(small, decimal_to_double(total.try_cast("decimal(31,18)") / n), decimal_to_double(total / n))


def accepted(lines: DataFrame) -> DataFrame:
    """Accepted feed trades with their line columns (``value`` dropped)."""
    return accepted_trades(lines)


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per 10-second batch and feed: received, accepted and rejected lines."""
    decoded = decode_trades(lines).withColumn("batch_id", batch_id("received_at"))
    return decoded.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("n_rejected"),
    )


def avg_price_by_symbol(trades: DataFrame) -> DataFrame:
    """Unweighted exact mean price per symbol, with the number of trades."""
    return trades.groupBy("symbol").agg(mean_price().alias("avg_price"), F.count(F.lit(1)).alias("n_trades"))


def avg_by_symbol_direction(trades: DataFrame) -> DataFrame:
    """Exact mean price and mean quantity per (symbol, direction)."""
    sums = trades.groupBy("symbol", "direction").agg(
        mean_price().alias("avg_price"),
        F.sum(F.col("quantity").cast("bigint")).alias("_sq"),
        F.count(F.lit(1)).alias("n_trades"),
    )
    return sums.select(
        "symbol",
        "direction",
        "avg_price",
        exact_mean(F.col("_sq").cast("decimal(20,0)"), F.col("n_trades")).alias("avg_quantity"),
        "n_trades",
    )


def with_running_mean(trades: DataFrame) -> DataFrame:
    """Each trade with ``avg_price``, the exact mean price of its symbol up to and including it.

    Order is arrival: ``received_at``, then ``line_id``.  Balanced even when one
    symbol carries most trades (see ``operators.ordered``).  Whole and fractional
    parts are summed apart, so sums may pass the 10^19 that fit beside 18 places;
    beyond it a sum is taken with 6 places, as in ``mean_price``.
    """
    fraction = F.col("price") % F.lit(1)
    sums = {
        "_whole": (F.col("price") - fraction).cast("decimal(20,0)"),
        "_fraction": fraction,
        "_n": F.lit(1).cast("bigint"),
    }
    out = running_totals(trades, ["symbol"], ["received_at", "line_id"], sums)
    return out.select(*trades.columns, mean_of_parts("_whole", "_fraction", "_n").alias("avg_price"))


def mean_of_parts(whole: str, fraction: str, count: str) -> Column:
    """Exact mean of prices whose whole and fractional parts were summed apart."""
    exact = F.col(whole).try_cast("decimal(37,18)") + F.col(fraction).cast("decimal(37,18)")
    return F.coalesce(exact_mean(exact, F.col(count)), exact_mean(F.col(whole).cast("decimal(30,0)") + F.col(fraction), F.col(count)))


def running_avg_price(trades: DataFrame) -> DataFrame:
    """For each trade, the exact mean price of its symbol up to and including it."""
    rows = with_running_mean(trades.select("line_id", "received_at", "symbol", "price"))
    return rows.select("line_id", "symbol", "avg_price")


def history_numbers(trades: DataFrame) -> DataFrame:
    """Each trade with ``seq_in_symbol``, its 1-based arrival position within its symbol."""
    return running_totals(trades, ["symbol"], ["received_at", "line_id"], {"seq_in_symbol": F.lit(1).cast("bigint")})


def daily_series(trades: DataFrame) -> DataFrame:
    """One daily series item per (symbol, UTC date): mean price, with min, max and count."""
    per_day = trades.groupBy(F.col("symbol").alias("key"), utc_date("received_at").alias("date")).agg(
        mean_price().alias("value"),
        F.count(F.lit(1)).alias("_n"),
        F.min("price").alias("_lo"),
        F.max("price").alias("_hi"),
    )
    params = F.create_map(
        F.lit("min"), decimal_to_double("_lo"),
        F.lit("max"), decimal_to_double("_hi"),
        F.lit("count"), F.col("_n").cast("double"),
    )
    return per_day.select("key", "date", "value", params.alias("params"))


def accepted_with_ids(
    lines: DataFrame, stored: DataFrame | None = None, rejects_path: str | None = None, again: bool = False
) -> DataFrame:
    """Accepted feed trades with every missing id assigned, decoding each line once.

    The decoded lines are written once to a table under the session's shared
    checkpoint folder; the trades, the ids the lines name and (when
    ``rejects_path`` is given) the quarantined lines with their reason are all
    read from that table.  With ``again`` the lines may have been stored before: a
    stored row with the full key of a trade is that trade, so its id is given again.
    """
    decoded = materialize(decode_trades(lines).drop("value"), work_path(lines.sparkSession, "decoded-lines"))
    if rejects_path:
        line_cols = [c for c in lines.columns if c != "value"]
        decoded.where(~F.col("accepted")).select(*line_cols, "reason").write.mode("overwrite").parquet(rejects_path)
    trades = decoded.where(F.col("accepted")).select(*[c for c in lines.columns if c != "value"], *TRADE_COLUMNS, PRICE_DOUBLE)
    existing = decoded.select(F.lower("named_id").alias("timestamp")).where(F.col("timestamp").isNotNull())
    if stored is not None:
        owner = [c for c in TRADE_KEY if c != "timestamp"] if again else []
        known = stored.select(F.lower("timestamp").alias("timestamp"), *owner)
        existing = existing.unionByName(known, allowMissingColumns=True)
    return assign_missing_ids(trades, existing)


def assigned_ids(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The new ids only: ``line_id``, ``timestamp`` and the embedded ``id_time``."""
    ided = accepted_with_ids(lines, stored)
    return ided.where("id_assigned").select("line_id", "timestamp", uuid_time("timestamp").alias("id_time"))


def ingest(stored: DataFrame, trades: DataFrame) -> DataFrame:
    """Upsert accepted feed trades (all with ids) into the stored table.

    Trades apply in arrival order; price becomes the nearest double.
    """
    writes = trades.select(
        *[F.col(PRICE_DOUBLE if c == "price" else c).alias(c) for c in TRADE_COLUMNS],
        "received_at",
        "line_id",
    )
    return upsert(stored, writes, ["received_at", "line_id"])
