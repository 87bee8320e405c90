"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, no accents, letters of other scripts and
digits that stand in for Latin letters replaced by them.  Word beginnings that
are far more common in toxic documents than in others make up the lexicon; the
weights found in a text, divided by its length in words, give the score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import staged, text_column

#: Cyrillic and Greek letters that look like Latin ones, and the letters they stand for.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεηικνορτυχ", "abekmhopctyxijsdgabenikvoptux", strict=True))
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieast" + "as", strict=True))
#: Harmless phrases; a lexicon word inside one does not count.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "sore loser", "pond scum")
#: Lengths of the word beginnings considered; a space after a word counts as its last letter.
BEGINNINGS = (4, 5, 6, 7)


class _Fold(dict):
    """Character table for ``str.translate``: a folded letter, or a space for anything else.

    Accents on their own, soft hyphens and other characters without width go.
    """

    def __missing__(self, code: int) -> str:
        if unicodedata.category(chr(code)) in ("Mn", "Me", "Cf"):
            self[code] = ""
            return ""
        char = chr(code).lower()
        base = unicodedata.normalize("NFKD", char)[:1]
        base = SUBSTITUTES.get(base) or HOMOGLYPHS.get(base, base)
        self[code] = base if base.isalpha() else " "
        return self[code]


def folded(text: bytes, table: _Fold) -> str:
    """The folded text with a space before and after."""
    return f" {text.decode('utf-8', 'replace').translate(table)} "


@dataclass
class Lexicon:
    """Weighted word beginnings and the density at which a text is as likely toxic as not."""

    weights: dict[str, float]
    middle: float = 1.0
    exceptions: Sequence[str] = EXCEPTIONS

    def density(self) -> Callable[[bytes], tuple[float]]:
        """A function from a text to the sum of its weights per word; 0 for a text without words."""
        automaton, table = ahocorasick.Automaton(), _Fold()
        for beginning, weight in self.weights.items():
            automaton.add_word(f" {beginning}", (len(beginning), weight))
        for phrase in self.exceptions:
            automaton.add_word(key := folded(phrase.encode(), table), (len(key) - 1, None))
        if not len(automaton):
            return lambda text: (0.0,)
        automaton.make_automaton()

        def of_text(text: bytes) -> tuple[float]:
            plain = folded(text, table)
            hits: dict[int, float] = {}
            excused: list[tuple[int, int]] = []
            for end, (length, weight) in automaton.iter(plain):
                begin = end - length
                if weight is None:
                    excused.append((begin, end))
                else:
                    hits[begin] = max(hits.get(begin, 0.0), weight)
            for begin, end in excused:
                for at in range(begin, end):
                    hits.pop(at, None)
            return (sum(hits.values()) / len(plain.split()) if hits else 0.0,)

        return of_text

    def score(self, text: str | Column) -> Column:
        """The score of a text column, from 0 to 1; 0.5 at the middle density."""
        density = text_column(self.density, "density double")(text)["density"]
        return density / (density + F.lit(self.middle))


def learn_lexicon(docs: DataFrame, labels: DataFrame, most_docs: int = 20_000, least_contexts: int = 8, least_ratio: float = 10.0, exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from labelled documents: ``labels`` has doc_id and toxic (0 or 1).

    At most about ``most_docs`` labelled documents are used, chosen by a hash of
    their id.  A word beginning enters the lexicon if it is ``least_ratio`` times as
    frequent in toxic documents as in others and follows ``least_contexts`` different
    words there, so that the other words of a toxic text with many copies stay out.
    Rows with a null label are ignored.  Without toxic documents the lexicon is
    empty and every score 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    part = min(1.0, most_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # Bounded by most_docs rows, so each task can hold it.
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = _Fold(), (defaultdict(int), defaultdict(int))
        contexts: dict[str, int] = defaultdict(int)
        for batch in batches:
            for toxic, text in zip(*batch.columns, strict=True):
                label, words = toxic.as_py(), folded(text.as_py(), table).split()
                seen = set()
                for before, word in set(zip(["", *words], words, strict=False)):
                    ended = f"{word} "
                    for size in BEGINNINGS:
                        if size <= len(ended):
                            seen.add(start := ended[:size])
                            if label:
                                contexts[start] |= 1 << (hash(before) & 31)
                for start in seen:
                    found[label][start] += 1
        starts = list({**found[0], **found[1]})
        yield pa.RecordBatch.from_arrays([pa.array(starts, pa.string()), *(pa.array([f[s] for s in starts], pa.int64()) for f in (*found, contexts))], ["start", "clean", "toxic", "contexts"])

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean_docs, toxic_docs = totals.get(0, 0), totals.get(1, 0)
    counts = sample.mapInArrow(count, "start string, clean long, toxic long, contexts long").groupBy("start").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("contexts")).alias("contexts"))
    ratio = (F.col("toxic") + 0.5) / (toxic_docs + 1) / ((F.col("clean") + 0.5) / (clean_docs + 1))
    rows = counts.where((F.col("contexts") >= least_contexts) & (ratio >= least_ratio)).select("start", F.log(ratio).alias("weight")).collect()
    weights: dict[str, float] = {}
    for start, weight in sorted(rows):
        # A longer beginning adds nothing unless it weighs more than those it begins with.
        if all(weight > weights.get(start[:size], 0.0) for size in BEGINNINGS if size < len(start)):
            weights[start] = weight
    lexicon = Lexicon(weights, 1.0, exceptions)
    density = text_column(lexicon.density, "density double")("text")["density"]
    scored = sample.select("toxic", density.alias("density")).toPandas()
    lexicon.middle = _middle(scored["density"].to_numpy(), scored["toxic"].to_numpy() > 0)
    return lexicon


def _middle(density: np.ndarray, toxic: np.ndarray) -> float:
    """The density that best separates toxic texts from others: halfway between its neighbours."""
    order = np.argsort(density, kind="stable")
    density, toxic = density[order], toxic[order]
    if not toxic.any() or density[-1] == 0:
        return 1.0
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(~toxic[::-1])[::-1], [0]])
    cuts = np.flatnonzero(np.diff(density) > 0) + 1
    best = cuts[np.argmin(wrong[cuts])] if len(cuts) else 0
    return float(density[best] + density[best - 1]) / 2 if best else math.nextafter(density[0], 0)
