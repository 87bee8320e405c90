"""Mix sources to target weights with Pareto order sampling.

Each source has a target in words.  Its documents are taken whole as often as the
target holds the source; the rest of the target is filled in the order of random
odds divided by inclusion odds, which gives a sample of fixed size with unequal
probabilities that does not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.ordered import running_totals


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """The target of each source: (source, source_size, target).

    ``sizes`` has one row per source, with its ``source_size``.  The weights go to
    the sources by code point, null last, and repeat.  They share ``budget`` times
    the size of all sources; no target exceeds ``most`` times its source, and what
    lies above is shared among the others by weight.  One task sorts the sources;
    their documents are not in it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
    # Sources reach their limits in the order of limit / weight.  ``level`` is what a unit of
    # weight gets if exactly the sources before this one are at their limits.
    level = F.col("limit") / F.col("weight")
    before = Window.orderBy(level, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", F.greatest(left / open_weight, F.lit(0.0)))
    final = F.max(F.when(F.col("level") <= level, F.col("level"))).over(whole)
    return levels.select("source", "source_size", F.coalesce(F.least("limit", final * F.col("weight")), F.col("limit")).alias("target"))


def allocate(docs: DataFrame, weights: Sequence[float], budget: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.  Sizes are
    in words.  Documents longer than the mean of their source have lower odds for
    the last copy, in proportion, so that no single one fills it.  The words taken
    from a source differ from its target by half a document at most.  Rows that
    share doc_id and source are taken together.  Null and empty texts have size 0;
    an empty table gives an empty table.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    targets = source_targets(sources, weights, budget, most).join(sources.select(F.col("source").alias("s"), "mean_size"), F.col("source").eqNullSafe(F.col("s"))).select(F.col("source").alias("s"), "source_size", "target", "mean_size")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = sized.join(targets, F.col("source").eqNullSafe(F.col("s"))).withColumn("whole", F.floor(ratio + 1e-9))
    rest = F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))

    share = F.least(F.greatest(rest / F.greatest("source_size", F.lit(1)), F.lit(1e-9)), F.lit(1 - 1e-9))
    inclusion = share / (1 - share) * F.least(F.lit(1.0), F.greatest("mean_size", F.lit(1)) / F.greatest("size", F.lit(1)))
    random = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ranked = known.select("doc_id", "source", "size", "source_size", "target", "whole", rest.alias("rest"), (random / (1 - random) / inclusion).alias("rank"))
    running = running_totals(ranked, ["source"], ["rank", "doc_id"], {"so_far": F.col("size")})
    extra = (F.col("so_far") - F.col("size") / 2 < F.col("rest")).cast("long")
    return running.select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float], budget: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """The mixed documents: each row as often as ``allocate`` says, with all its columns."""
    taken = allocate(docs, weights, budget, most, seed).where("copies > 0")
    copies = taken.select(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]) & docs["source"].eqNullSafe(copies["taken_source"])).select(docs["*"])
