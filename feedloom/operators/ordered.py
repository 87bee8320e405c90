"""Running totals and positions that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` puts a whole group in one
task.  When one symbol or word holds a large share of all rows that task holds
that share of the data.  These operators cut the ordered rows into balanced
ranges instead:

1. range-partition by ``(group, order)``; a hot group spans many ranges;
2. cut lineage with a reliable checkpoint, so both uses below see the same
   ranges even if an executor is lost;
3. running totals inside each (range, group) piece;
4. per-piece totals (a table of at most ranges + groups rows), turned into
   offsets with a window over the pieces of each group;
5. add the offset of each piece back to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import checkpoint_root

_PID = "_range_id"


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: dict[str, Column],
    num_ranges: int | None = None,
) -> DataFrame:
    """Add, for each row, the sum of each value over its group up to and including it.

    ``order_by`` must give a total order within a group (add a unique column as
    the last tie-breaker); ``values`` maps an output name to a numeric column.
    Group columns are compared null-safely.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    value_names = list(values)
    staged = df.select("*", *[values[n].alias(f"_v_{n}") for n in value_names])
    range_keys = [F.col(g) for g in group_by] + order_cols
    ranged = (
        staged.repartitionByRange(num_ranges, *range_keys) if num_ranges else staged.repartitionByRange(*range_keys)
    )
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)

    piece = [_PID, *group_by]
    in_piece = Window.partitionBy(*piece).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(f"_v_{n}").over(in_piece).alias(f"_loc_{n}") for n in value_names])

    totals = ranged.groupBy(*piece).agg(*[F.sum(f"_v_{n}").alias(f"_tot_{n}") for n in value_names])
    before = Window.partitionBy(*group_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"_o_{c}") for c in piece],
        *[F.coalesce(F.sum(f"_tot_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in value_names],
    )
    cond = [local[c].eqNullSafe(offsets[f"_o_{c}"]) for c in piece]
    joined = local.join(offsets, cond, "inner")
    return joined.select(*df.columns, *[_add(joined, f"_loc_{n}", f"_off_{n}").alias(n) for n in value_names])


def _add(df: DataFrame, a: str, b: str) -> Column:
    """Add two sums without losing decimal places.

    Adding two ``decimal(38, s)`` values would round to ``s - 1`` places, so
    decimal parts are narrowed to 37 digits first (sums stay far below that).
    """
    dtype = df.schema[a].dataType
    if isinstance(dtype, T.DecimalType):
        narrow = T.DecimalType(37, dtype.scale)
        return (F.col(a).cast(narrow) + F.col(b).cast(narrow)).cast(T.DecimalType(38, dtype.scale))
    return F.col(a) + F.col(b)


def next_in_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_col: str,
    name: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: the next value of ``order_col`` within the row's group (null for the last).

    ``order_col`` must be unique within a group.  Like ``running_totals`` the
    rows are cut into ranges, so a group holding most rows spans many tasks:
    the next value is found inside each (range, group) piece, and for a piece's
    last row it is the first value of the group's next piece, read from a table
    of at most ranges + groups rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(g) for g in group_by] + [F.col(order_col)]
    ranged = df.repartitionByRange(num_ranges, *keys) if num_ranges else df.repartitionByRange(*keys)
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    piece = [_PID, *group_by]
    local = ranged.withColumn("_local_next", F.lead(order_col).over(Window.partitionBy(*piece).orderBy(order_col)))
    firsts = ranged.groupBy(*piece).agg(F.min(order_col).alias("_first"))
    following = firsts.select(
        *[F.col(c).alias(f"_o_{c}") for c in piece],
        F.lead("_first").over(Window.partitionBy(*group_by).orderBy(_PID)).alias("_next_first"),
    )
    cond = [local[c].eqNullSafe(following[f"_o_{c}"]) for c in piece]
    joined = local.join(following, cond, "inner")
    return joined.select(*df.columns, F.coalesce(F.col("_local_next"), F.col("_next_first")).alias(name))


def positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order, restarting for each ``within`` group.

    Rows tied in ``order_by`` get distinct positions in an unspecified order.
    """
    numbered = running_totals(df, list(within), order_by, {name: F.lit(1).cast("bigint")})
    return numbered
