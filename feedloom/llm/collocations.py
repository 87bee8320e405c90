"""Collocations: word sequences that occur together more often than their parts explain.

N-grams are counted by prefix-free parsing.  Each text becomes a row of tokens and is cut
into chunks wherever the content itself says so: at every window of three tokens
whose hash is a multiple of ``CHUNK_TOKENS``.  Repeated passages thus fall into the same
chunks wherever they stand.  A chunk ends with the window that begins the next one, and
only n-grams that begin before that window belong to it, so each occurrence counts
once.  The distinct chunks form a dictionary with their frequencies; n-grams are
counted in the dictionary and weighted by those.

Most n-grams are rare.  Two passes over the dictionary add up hashes, first of words and
pairs, then of longer n-grams made of frequent pairs.  A bitmap of fixed size tells the
last pass which n-grams can be frequent, and only those are counted, exactly, by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import staged

#: Words of the longest phrase.
MOST_WORDS = 4
#: Tokens that two neighbouring chunks share.
OVERLAP = MOST_WORDS - 1
#: Mean number of tokens from one chunk to the next.
CHUNK_TOKENS = 32
#: Bits of the filter of frequent n-grams: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26
#: Bits of a hash by which n-grams are counted before they are known to be frequent; short ones take less room in a shuffle.
_COUNTED_BITS = 40
#: Bits that Spark puts into one bitmap.
_BUCKET_BITS = 1 << 15
#: Tasks that share the ranking of a language.
_SPREAD = 64
#: Marks between pieces become line feeds, so that pieces are lines; tabs become spaces.
_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, tokens), np.uint64, len(tokens))


def _mixed(*hashes: np.ndarray) -> np.ndarray:
    """One 64-bit hash of several, in their order."""
    mixed = np.ones(1, np.uint64)
    for part in hashes:
        mixed = (mixed ^ part) * _FACTOR
        mixed = mixed ^ (mixed >> np.uint64(29))
    return mixed


def text_chunks(text: bytes) -> list[bytes]:
    """The chunks of a text in order.

    Tokens are lower-case words (A to Z only) and an empty one after each piece, and are
    joined by spaces; the text ends with ``OVERLAP`` empty ones.
    """
    pieces = (piece.split() for piece in text.lower().translate(_PIECES).split(b"\n"))
    tokens = [token for words in pieces if words for token in (*words, b"")]
    if not tokens:
        return []
    tokens += [b""] * (OVERLAP - 1)
    hashes = _hashes(tokens)
    windows = _mixed(*(hashes[i : len(hashes) - OVERLAP + 1 + i] for i in range(OVERLAP)))
    cuts = np.flatnonzero(windows[1:-1] % np.uint64(CHUNK_TOKENS) == 0) + 1
    ends = [*cuts.tolist(), len(tokens) - OVERLAP]
    return [b" ".join(tokens[a : b + OVERLAP]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, n): the distinct chunks of all texts and how often each occurs in its language."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, bytes]] = Counter()
            for lang, text in zip(*batch.columns, strict=True):
                key = lang.as_py()
                found.update((key, chunk) for chunk in text_chunks(text.as_py()))
                if len(found) > 50_000:
                    yield _rows(found)
                    found.clear()
            yield _rows(found)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return texts.mapInArrow(parse, "lang string, chunk string, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _rows(counts: dict[tuple[str, bytes], int]) -> pa.RecordBatch:
    langs, texts = zip(*counts, strict=True) if counts else ((), ())
    columns = [pa.array(langs, pa.string()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "chunk", "n"])


class _Tokens:
    """The tokens of a batch of chunks, with the hashes of the n-grams that begin at each."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.langs, chunks, counts = (batch.column(i).to_pylist() for i in range(3))
        parts = [chunk.encode().split(b" ") for chunk in chunks]
        sizes = np.array([len(part) for part in parts])
        self.tokens = [token for part in parts for token in part]
        self.chunk = np.repeat(np.arange(len(parts)), sizes)
        self.n = np.array(counts, np.int64)[self.chunk]
        #: Whether n-grams that begin here belong to the chunk.
        self.own = np.ones(len(self.tokens), bool)
        for i in range(1, OVERLAP + 1):
            self.own[np.cumsum(sizes) - i] = False
        self.word = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens)) > 0
        langs = _hashes([lang.encode() for lang in self.langs])[self.chunk] + np.uint64(1 << 32)
        words = _hashes(self.tokens)
        #: By number of words, from 1; those of n-grams that the batch cuts off are 0.
        self.hashes = [_mixed(langs, words)]
        for size in range(1, MOST_WORDS):
            self.hashes.append(np.append(_mixed(self.hashes[-1][:-1], np.append(words[size:], np.zeros(size - 1, np.uint64))), np.uint64(0)))

    def begins(self, size: int) -> np.ndarray:
        """Whether ``size`` words of one piece begin at each token and belong to its chunk."""
        found = self.own.copy()
        for i in range(size):
            found[: len(found) - i] &= self.word[i:]
        return found

    def marked(self, size: int, bits: np.ndarray, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Whether the filter has the n-gram of ``size`` words that begins at each token, or at some."""
        slots = (self.hashes[size - 1][at] & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        return (bits[slots >> 3] >> (slots & 7)) & 1 == 1


    def phrases(self, bits: np.ndarray) -> dict[tuple[str, bytes], int]:
        """How often each phrase that the filter has occurs in each language; the empty phrase counts all words."""
        langs, lang = _numbered(self.langs)
        words, word = _numbered(self.tokens)
        at = np.flatnonzero(self.begins(1))
        # Equal phrases get equal numbers: those of the phrase without its last word, then of that word.
        number = lang[self.chunk]
        totals = np.bincount(number[at], self.n[at], len(langs)).astype(np.int64)
        found = {(name, b""): n for name, n in zip(langs, totals.tolist(), strict=True)}
        for size in range(1, MOST_WORDS + 1):
            # A frequent phrase begins with a frequent one, so only the places of those are left.
            at = at[self.begins(size)[at]]
            at = at[self.marked(size, bits, at)]
            _, first, same = np.unique(number[at] * len(words) + word[at + size - 1], return_index=True, return_inverse=True)
            number[at] = same
            sums = np.bincount(same, self.n[at], len(first)).astype(np.int64)
            for i, chunk, n in zip(at[first].tolist(), self.chunk[at[first]].tolist(), sums.tolist(), strict=True):
                found[self.langs[chunk], b" ".join(self.tokens[i : i + size])] = n
        return found


def _numbered(values: list) -> tuple[list, np.ndarray]:
    """The distinct values and, for each value, its place among them."""
    places = {value: i for i, value in enumerate(dict.fromkeys(values))}
    return list(places), np.fromiter(map(places.__getitem__, values), np.int64, len(values))


def _frequent_bits(dictionary: DataFrame, sizes: tuple[int, ...], least: int, bits: np.ndarray) -> np.ndarray:
    """A bitmap, by hash, of the n-grams of some sizes that occur ``least`` times; a few others share their bits.

    Those of three words or more count only if ``bits`` has all pairs in them.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tokens = _Tokens(batch)
            begins = [tokens.begins(size) for size in sizes]
            if max(sizes) > 2:
                pairs = tokens.marked(2, shared.value)
                for size, found in zip(sizes, begins, strict=True):
                    for i in range(size - 1):
                        found[: len(found) - i] &= pairs[i:]
            hashes = np.concatenate([tokens.hashes[size - 1][found] for size, found in zip(sizes, begins, strict=True)])
            hashes &= np.uint64((1 << _COUNTED_BITS) - 1)
            counts = np.concatenate([tokens.n[found] for found in begins])
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else []
            sums = np.add.reduceat(counts, first) if len(hashes) else counts
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(sums)], ["hash", "n"])

    sums = dictionary.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.col("hash").bitwiseAND(FILTER_BITS - 1) + 1
    buckets = sums.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros((FILTER_BITS // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in buckets.toLocalIterator():
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n): phrases of 1 to 4 words that occur ``least`` times or more, and their number.

    The empty phrase, of size 0, stands for all words of a language.
    """
    # Tasks that read one language each find fewer different phrases.
    dictionary = staged(chunk_dictionary(docs), "chunks", folders_by=("lang",), compression="zstd")
    # A folder cannot name an empty language, which comes back as null.
    dictionary = dictionary.select(F.coalesce("lang", F.lit("")).alias("lang"), "chunk", "n")
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for sizes in ((1, 2), tuple(range(3, MOST_WORDS + 1))):
        bits = bits | _frequent_bits(dictionary, sizes, least, bits)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _rows(_Tokens(batch).phrases(shared.value)).rename_columns(["lang", "phrase", "n"])

    counts = dictionary.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counts.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", size.alias("size"), "n")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, covered: int = 80) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 4 words in each language.

    Takes ``text`` and ``lang`` (null: ``und``); other columns are ignored, repeated rows
    count each, and null or empty texts have no words.  A phrase must occur ``least`` times.
    Its score is 2,000,000 times its count by the counts of its two parts together, at the
    cut that makes this least.  A phrase goes if a longer one holds it and occurs at least
    ``covered`` % as often.  Returns lang, rank, phrase, a (its count), l and r (of its
    parts), n (all words of the language) and score.
    """
    phrases = staged(frequent_phrases(docs, least), "phrases")
    longer = phrases.where("size >= 2")
    words = F.split("phrase", " ")
    part = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")

    # Both parts of a frequent phrase are frequent, so the joins find each.
    cuts = longer.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = lambda column: F.col(column).cast("decimal(28,0)")
    cuts = cuts.withColumns({"numerator": wide("a") * 2_000_000, "denominator": wide("l") + wide("r")}).withColumn("score", F.expr("numerator div denominator"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(split(phrase, ' '), i, s), ' '))))")
    held = longer.where("size > 2").select("lang", F.col("n").alias("longest"), F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    left = scored.join(held, ["lang", "phrase"], "left").where(F.col("longest").isNull() | (wide("longest") * 100 < wide("a") * covered))

    # The best of each share first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD)).alias("share"))
    best = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    totals = phrases.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
