"""Quality rules whose cutoffs keep the share of good documents they reject under control.

A rule rejects texts in which one share (of symbols, repeated lines, repeated words,
exclamation marks) is above a cutoff.  For each stratum of documents, labelled good
ones tell how often each candidate cutoff errs.  A cutoff is allowed if the exact
binomial probability of so few errors, were the true rate at the limit, is below the
confidence level divided by the number of tests.  The strictest allowed one is used.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import let, staged

_BLANK = r"[\x20\x09-\x0D]+"
#: Words in a window that counts as repeated when it occurs again in the text.
WINDOW = 8
#: Each rule's share; a text is rejected when it is above the cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "exclamations": "n_exclamations / n_words",
}
#: Candidate cutoffs of every rule.
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5)


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of 8 words found twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(p: Column) -> Column:
            same = lambda x, i: (F.get(p, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(p, F.greatest(i - 1, F.lit(0)))["h"] == x["h"]))
            return F.sort_array(F.transform(F.filter(p, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

        steps = let(let(placed, places), lambda at: F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    several = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, several).otherwise(0)


def text_statistics(text: str) -> Column:
    """A struct of counts over a whole text; all 0 for a null text, but for one line."""
    known = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    count = lambda pattern: F.char_length(F.regexp_replace(known, pattern, "")).cast("long")
    lines = F.split(known, "\n")
    filled = let(F.filter(lines, lambda line: F.char_length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0), lambda l: F.size(l) - F.size(F.array_distinct(l)))
    return F.struct(
        let(F.array_remove(F.split(known, _BLANK), ""), of_words).alias("words"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count(r"[^!]+").alias("n_exclamations"),
        F.size(lines).cast("long").alias("n_lines"),
        filled.cast("long").alias("n_dup_lines"),
    )


def few_errors_probability(errors: Column, n: Column, rate: float) -> Column:
    """The binomial probability of at most ``errors`` errors in ``n`` trials at ``rate``."""
    odds = F.lit(rate / (1 - rate))
    first = F.struct((n * F.log1p(F.lit(-rate))).alias("log"), F.exp(n * F.log1p(F.lit(-rate))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((n - i + 1) / i * odds)
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(errors > 0, F.sequence(F.lit(1).cast("long"), errors)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(terms, first, add)["sum"]


def safe_cutoffs(judged: DataFrame, limit: float, error: float, cutoffs: Sequence[float]) -> DataFrame:
    """The strictest allowed cutoff of each stratum and rule: (stratum, rule, cutoff).

    ``judged`` holds the good documents: stratum and one share per rule.  With
    probability 1 - ``error`` no returned cutoff rejects more than ``limit`` of the good
    documents of its stratum.  Strata with too few labels get no cutoff.
    """
    tests = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (F.col(rule) > c).cast("long").alias("over")) for rule in RULES for c in cutoffs])
    tried = judged.select("stratum", F.inline(tests)).groupBy("stratum", "rule", "cutoff").agg(F.count("*").alias("n"), F.sum("over").alias("errors"))
    tried = tried.withColumn("tests", F.count("*").over(Window.partitionBy()))
    allowed = F.when(F.col("errors") < F.col("n") * limit, few_errors_probability(F.col("errors"), F.col("n"), limit) <= error / F.col("tests"))
    return tried.where(allowed).groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", limit: float = 0.01, error: float = 0.05, cutoffs: Sequence[float] = CUTOFFS) -> DataFrame:
    """Count, test and judge every document.

    Takes doc_id, text and the ``stratum`` column of ``docs``, and doc_id and quality (1:
    good) of ``labels``; other columns are ignored.  Returns doc_id, the counts of
    ``text_statistics`` and rejected_by, the rules that reject the document.  Null and
    empty texts have counts of 0 and no rule rejects them.  A null stratum is one of
    its own.  Without labels nothing is rejected.  With probability 1 - ``error`` all rules
    together reject at most ``limit`` of the good documents of each stratum: each rule may
    reject an equal part of it.
    """
    counted = docs.select("doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), text_statistics("text").alias("s"))
    stats = staged(counted.select("doc_id", "stratum", "s.words.*", "s.n_symbols", "s.n_exclamations", "s.n_lines", "s.n_dup_lines"), "text-statistics")
    shares = [F.coalesce(F.try_divide(*map(F.col, share.split(" / "))), F.lit(0.0)).alias(rule) for rule, share in RULES.items()]
    good = labels.where("quality = 1").select("doc_id")
    cuts = safe_cutoffs(stats.join(good, "doc_id", "left_semi").select("stratum", *shares), limit / len(RULES), error, cutoffs)
    by_stratum = cuts.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cuts"))
    broken = [F.when(share > F.try_element_at("cuts", F.lit(rule)), F.lit(rule)) for rule, share in zip(RULES, shares, strict=True)]
    return stats.join(by_stratum, "stratum", "left").select(*stats.drop("stratum").columns, F.array_compact(F.array(*broken)).alias("rejected_by"))
