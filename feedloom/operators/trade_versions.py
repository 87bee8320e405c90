"""The stored trade table over time, from its first state and its write log.

A write replaces the whole row with its key, so a trade's state at an instant is its last
write up to then.  Only trades with writes are followed; the others keep their state
and are never shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions import trade_fields as tf
from feedloom.operators.ordered import running_totals
from feedloom.operators.trade_store import PREFIX, asked_levels, key_prefixes, split_requests
from feedloom.schemas import TRADE_COLUMNS, TRADE_KEY

#: Orders what was there at the start before any instant, in microseconds.
_START = -(2**62)


def state_changes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """What each write does to the number and quantity of valid trades.

    Returns exchange, direction, symbol, ``at`` (microseconds), ``trades`` and ``quantity``:
    the differences to the trade's state before.  Writes that change neither are left out.
    """
    valid = F.coalesce(tf.trade_is_valid(), F.lit(False))
    state = [F.when(valid, value.cast("bigint")).otherwise(0).alias(name) for name, value in (("trades", F.lit(1)), ("quantity", F.col("quantity")))]
    before = stored.join(writes.select(*TRADE_KEY).distinct(), TRADE_KEY, "left_semi").select(*TRADE_KEY, *state)
    before = before.groupBy(*TRADE_KEY).agg(F.sum("trades").alias("trades"), F.sum("quantity").alias("quantity"))
    rows = before.withColumns({"at": F.lit(_START), "write_id": F.lit(None).cast("bigint")}).unionByName(
        writes.select(*TRADE_KEY, F.unix_micros("written_at").alias("at"), "write_id", *state)
    )
    # A key holds the trade's unique id, so it has few writes.
    in_order = Window.partitionBy(*TRADE_KEY).orderBy("at", "write_id")
    change = lambda name: (F.col(name) - F.lag(name, 1, 0).over(in_order)).alias(name)
    changes = rows.select("exchange", "direction", "symbol", "at", change("trades"), change("quantity"))
    return changes.where(f"at > {_START} AND (trades <> 0 OR quantity <> 0)")


def lookup_as_of(stored: DataFrame, writes: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each lookup found in the table as it stood when it was asked.

    ``stored`` is the table before all ``writes``.  A request sees the writes up to and
    including its ``requested_at``.  Returns (answers, rejected requests with a reason);
    answers have ``request_id``, ``n_trades`` and ``quantity_sum`` of the matching valid trades.

    Changes and requests are put in one order, by prefix and time, and each request gets the
    running total of the changes before it.  A prefix with most trades spans many tasks,
    and no request is joined with the trades it matches.
    """
    wanted, rejected = split_requests(requests)
    asked = wanted.select("request_id", *PREFIX, F.unix_micros("requested_at").alias("at"), F.lit(1).alias("kind"), F.lit(0).cast("bigint").alias("trades"), F.lit(0).cast("bigint").alias("quantity"))
    first = stored.where(tf.trade_is_valid()).select("exchange", "direction", "symbol", F.lit(_START).alias("at"), F.lit(1).cast("bigint").alias("trades"), F.col("quantity").cast("bigint").alias("quantity"))
    changes = first.unionByName(state_changes(stored.select(*TRADE_COLUMNS), writes))
    per_prefix = changes.select("at", "trades", "quantity", F.inline(key_prefixes(asked_levels(wanted) or [0]))).groupBy(*PREFIX, "at").agg(F.sum("trades").alias("trades"), F.sum("quantity").alias("quantity"))
    ordered = asked.unionByName(per_prefix.withColumns({"kind": F.lit(0), "request_id": F.lit(None).cast("bigint")}))
    totals = running_totals(ordered, PREFIX, ["at", "kind", "request_id"], {"n_trades": F.col("trades"), "quantity_sum": F.col("quantity")})
    return totals.where("kind = 1").select("request_id", "n_trades", "quantity_sum"), rejected
