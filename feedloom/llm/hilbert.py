"""Shards cut from a Hilbert curve over several metadata columns.

Neighbours on the curve are alike in every column, so a shard, and each file in it,
covers a small box of the metadata, and readers skip files by minimum and maximum
on any of the columns.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import staged
from feedloom.operators.ordered import positions


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place on the Hilbert curve of a cell with coordinates of ``bits`` bits.

    Goes from coarse to fine: in each step the cell's corner is read in Gray code
    order, then the axes are turned as the curve turns in that corner.
    """
    n, index, entry, turn = len(point), 0, 0, 0
    mask = (1 << n) - 1
    for level in reversed(range(bits)):
        corner = sum((x >> level & 1) << i for i, x in enumerate(point)) ^ entry
        corner = (corner >> turn + 1 | corner << n - turn - 1) & mask
        step = corner
        for shift in range(1, n):
            step ^= corner >> shift
        index = index << n | step
        start = 0 if step == 0 else (lambda g: g ^ g >> 1)((step - 1) // 2 * 2)
        entry ^= (start << turn + 1 | start >> n - turn - 1) & mask
        ones = step if step & 1 else max(step - 1, 0)
        trailing = (~ones & ones + 1).bit_length() - 1
        turn = (turn + (trailing % n) + 1) % n
    return index


def level(docs: DataFrame, column: Column, levels: int) -> Column:
    """The level, from 0, of a column cut into levels of about equal row counts.

    Levels follow the sort order, nulls first.  One task sorts the distinct values, so
    long ranges of numbers should be made coarse before (a logarithm, a day); only the
    first value of each level comes to the driver.
    """
    values = docs.groupBy(column.alias("value")).count()
    before = F.sum("count").over(Window.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")
    cut = values.select("value", F.floor(before * levels / F.sum("count").over(Window.partitionBy())).cast("int").alias("level"))
    firsts = cut.where("value is not null").groupBy("level").agg(F.min("value").alias("first")).collect()
    return F.coalesce(*[F.when(column >= F.lit(r["first"]), r["level"]) for r in sorted(firsts, reverse=True)], F.lit(0))


def write_shards(docs: DataFrame, folder: str, shards: int = 8, bits: int = 4) -> DataFrame:
    """Write documents into ``shards`` shards whose row counts differ by one at most.

    Takes doc_id, text, lang and source; they are written as Parquet, partitioned by
    ``shard`` and sorted along the curve over source, language and length.  Equal
    texts of one source and language lie side by side.  Returns (doc_id, shard,
    slot), where ``slot`` counts the rows of a shard from 0.  A null text is as long as
    an empty one; doc_id must be unique.  An empty table gives no rows.
    """
    length = F.floor(F.log2(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1.0))).cast("int")
    cell = [level(docs, column, 1 << bits) for column in (F.col("source"), F.col("lang"), length)]
    curve = F.array(*[F.lit(hilbert_index(point, bits)) for point in itertools.product(range(1 << bits), repeat=3)])
    at = (cell[0] * (1 << bits) + cell[1]) * (1 << bits) + cell[2]
    rows = docs.select("doc_id", "text", "lang", "source", F.get(curve, at).alias("curve"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("crc"))

    order = ["curve", "crc", "doc_id"]
    keys = staged(rows.select(*order), "curve-keys")
    total = keys.count()
    shard = F.floor((F.col("pos") - 1) * shards / F.lit(max(total, 1))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    placed = positions(keys, order).withColumn("shard", shard)
    placed = staged(placed.select(*order, "shard", (F.col("pos") - 1 - first).cast("long").alias("slot")), "shard-places")

    # The first row of each shard is all that the writers need to know.
    cuts = placed.where("slot = 0 and shard > 0").collect()
    beyond = [F.struct(*order) >= F.struct(*[F.lit(cut[c]).cast(keys.schema[c].dataType).alias(c) for c in order]) for cut in cuts]
    sharded = rows.withColumn("shard", sum((b.cast("int") for b in beyond), F.lit(0)))
    sharded.repartitionByRange(*order).sortWithinPartitions("shard", *order).drop("curve", "crc").write.partitionBy("shard").parquet(folder)
    return placed.select("doc_id", "shard", "slot")
