"""Language identification with unigram models of pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary.  Each language has its own
probabilities for them, learned from word counts by expectation maximisation.  The
probability of a word in a language is the sum over all ways to cut it into pieces,
which a forward pass over its letters gives.  A text has the product of its words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import remembered, staged, texts_column

#: Stands before the first letter of a word in the vocabulary.
WORD_START = "▁"
#: Longer words are scored in parts of so many letters.
PART = 64
#: Words whose probabilities a Python worker remembers.
CACHED_WORDS = 500_000
#: Bytes of text that are scored together.
SLICE_BYTES = 1 << 21
#: Keeps the numbers of a forward pass near 1: a usual probability of one letter.
_LETTER = 0.05
#: Of the hashes that find pieces: any large odd number.
_FACTOR = 0x9E3779B97F4A7C15
#: Bytes that are no letters become spaces; those of other scripts stay.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def vocabulary_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece model in lower case, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return sorted({model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not special(i)})


def words_of(text: bytes) -> list[bytes]:
    """The words of a text: runs of anything but blanks, digits and ASCII signs."""
    return text.translate(_LETTERS).split()


class Lattice:
    """All pieces in a list of words: each leads from one place between letters to a later one.

    Places are numbered through all words; ``groups`` holds the pieces by the number of letters
    before their end, so that the sums up to there are ready when a group's turn comes.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[bytes]) -> None:
        parts: list[str] = []
        self.numbers = []
        for number, word in enumerate(b"\n".join(words).decode("utf-8", "replace").lower().split("\n") if words else []):
            letters = WORD_START + word
            for begin in range(0, len(letters), PART):
                parts.append(letters[begin : begin + PART])
                self.numbers.append(number)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.last = np.cumsum(sizes + 1) - 1
        self.first = self.last - sizes
        self.places = int(sizes.sum()) + len(parts)

        lengths = vocabulary.lengths
        begins, pieces = vocabulary.find("\n".join(parts))
        # Letters outside the vocabulary count as a piece of their own.
        other = np.ones(self.places, bool)
        other[self.last] = other[begins[lengths[pieces] == 1]] = False
        unknown = np.flatnonzero(other)
        begins, pieces = np.concatenate([begins, unknown]), np.concatenate([pieces, np.full(len(unknown), len(lengths) - 1)])
        ends = begins + lengths[pieces]
        depth = (ends - np.repeat(self.first, sizes + 1)[ends]).astype(np.uint8)  # at most PART; small numbers sort faster
        order = np.lexsort((ends, depth))
        cuts = np.flatnonzero(np.diff(depth[order])) + 1
        self.groups = list(zip(*(np.split(column[order], cuts) for column in (begins, ends, pieces)), strict=True)) if len(order) else []

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """For each place, the sum over all ways to get there; ``weights`` has a row for each piece."""
        sums = np.zeros((self.places, weights.shape[1]))
        sums[self.first] = 1
        for begins, ends, pieces in self.groups:
            runs = np.flatnonzero(np.append(True, ends[1:] != ends[:-1]))
            sums[ends[runs]] = np.add.reduceat(sums[begins] * weights[pieces], runs, axis=0)
        return sums

    def word_logs(self, weights: np.ndarray) -> np.ndarray:
        """Log weight of each word, one column a language."""
        logs = np.log(np.maximum(self.forward(weights)[self.last], 1e-300))
        starts = np.flatnonzero(np.append(True, np.diff(self.numbers) > 0))
        return np.add.reduceat(logs, starts, axis=0)

    def expected(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur ``counts`` times; ``weights`` has one column."""
        before = self.forward(weights)[:, 0]
        after = np.zeros(self.places)
        after[self.last] = counts[self.numbers] / np.maximum(before[self.last], 1e-300)
        total = np.zeros(len(weights))
        for begins, ends, pieces in reversed(self.groups):
            share = after[ends] * weights[pieces, 0]
            np.add.at(after, begins, share)
            np.add.at(total, pieces, share * before[begins])
        return total


class Vocabulary:
    """Finds pieces in words by their hashes; the last number stands for a letter outside the vocabulary."""

    def __init__(self, pieces: Sequence[str]) -> None:
        self.lengths = np.array([*map(len, pieces), 1])
        hashes = np.array([self._hash(piece) for piece in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        #: By a part of the hash: the place in ``hashes`` of one piece that has it, -1 if none does.
        self.places = np.full(1 << 20, -1, np.int32)
        self.places[self._part(self.hashes)] = np.arange(len(hashes))

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * _FACTOR + ord(letter)) % 2**64
        return value

    @staticmethod
    def _part(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * np.uint64(_FACTOR)) >> np.uint64(44)).astype(np.int64)

    def find(self, letters: str) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces begin in a string, and their numbers."""
        codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        hashes, found = np.zeros(len(codes) + 1, np.uint64), []
        for size in range(1, min(int(self.lengths.max()), len(codes)) + 1):
            hashes = hashes[:-1] * np.uint64(_FACTOR) + codes[size - 1 :]
            at = self.places[self._part(hashes)]
            begins = np.flatnonzero(at >= 0)
            at, wanted = at[begins], hashes[begins]
            # Another piece may share that part of the hash.
            others = np.flatnonzero(self.hashes[at] != wanted)
            at[others] = np.minimum(np.searchsorted(self.hashes, wanted[others]), len(self.hashes) - 1)
            same = np.ones(len(at), bool)
            same[others] = self.hashes[at[others]] == wanted[others]
            found.append((begins[same], self.order[at[same]]))
        return tuple(map(np.concatenate, zip(*found, strict=True)))

    def lattice(self, words: Sequence[bytes]) -> Lattice:
        return Lattice(self, words)

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Probabilities, one row a language, turned around and divided by those of usual letters."""
        return probabilities.T / _LETTER ** self.lengths[:, None]


def _predictor(pieces: tuple[str, ...], langs: tuple[str, ...], shares: bytes, probabilities: bytes) -> Callable[[list[bytes]], list[tuple[str, float]]]:
    vocabulary, known = Vocabulary(pieces), {}
    weights = vocabulary.weights(np.frombuffer(probabilities).reshape(len(langs), -1 if langs else len(pieces) + 1))
    prior = np.log(np.frombuffer(shares))
    logs = np.empty((0, len(langs)))

    def of_texts(texts: list[bytes]) -> list[tuple[str, float]]:
        nonlocal logs
        parts = [words_of(text) if langs and any(map(str.isalpha, text.decode("utf-8", "replace"))) else [] for text in texts]
        new = list(set().union(*parts).difference(known))
        first = len(known)
        known.update(zip(new, range(first, first + len(new)), strict=True))
        if len(known) > len(logs):
            logs = np.concatenate([logs[:first], np.empty((len(known) - first + 50_000, len(langs)))])
        if new:
            logs[first : len(known)] = vocabulary.lattice(new).word_logs(weights)
        found = []
        for words in parts:
            if words:
                total = prior + logs[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                best = int(total.argmax())
                found.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
            else:
                found.append(("und", 0.0))
        if len(known) > CACHED_WORDS:
            # The first words seen are the frequent ones; they stay.
            for word in new:
                del known[word]
        return found

    return of_texts


@dataclass
class LanguageModel:
    """Piece probabilities of each language, and how common the languages are."""

    pieces: list[str]
    langs: list[str]
    shares: np.ndarray
    probabilities: np.ndarray

    def predictor(self) -> Callable[[list[bytes]], list[tuple[str, float]]]:
        """A function from texts to the likeliest language of each and the probability of that.

        A Python worker keeps it, with the words it has seen, for its further tasks.
        """
        return remembered(_predictor, tuple(self.pieces), tuple(self.langs), self.shares.tobytes(), self.probabilities.tobytes())

    def predict(self, text: str | Column) -> Column:
        """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

        A text without letters, also a null one, is ``und`` with score 0.
        """
        return texts_column(self.predictor, "lang string, score double", SLICE_BYTES)(text)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, Counter[bytes]] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            columns = [pa.repeat(lang, len(counts)), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])
        found.clear()

    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            found[lang.as_py()].update(words_of(text.as_py()))
            if sum(map(len, found.values())) > 300_000:
                yield from rows()
    yield from rows()


def learn_languages(docs: DataFrame, pieces: list[str], passes: int = 2, smoothing: float = 0.1) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all documents; rows with a null in either are ignored.

    ``passes`` is the number of rounds of expectation maximisation, and ``smoothing`` is added
    to the count of each piece.  The driver holds one number for each piece and language.
    """
    spark = docs.sparkSession
    known = docs.where("text is not null and lang is not null").select("lang", F.col("text").cast("binary").alias("text"))
    counted = known.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = staged(counted, "word-counts")
    totals = known.groupBy("lang").count().orderBy("lang").collect()
    langs = [row["lang"] for row in totals]
    shares = np.array([row["count"] for row in totals], float)
    probabilities = np.full((len(langs), len(pieces) + 1), 1 / (len(pieces) + 1))
    # The table is small but each word takes long, so it is dealt to more tasks than its size asks for.
    dealt = words.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word") if langs else words

    for _ in range(passes if langs else 0):
        def expect(batches: Iterator[pa.RecordBatch], probabilities: np.ndarray = probabilities) -> Iterator[pa.RecordBatch]:
            vocabulary = Vocabulary(pieces)
            weights = vocabulary.weights(probabilities)
            total = np.zeros_like(weights)
            for batch in batches:
                of_row = np.array([langs.index(lang) for lang in batch.column(0).to_pylist()])
                words, counts = batch.column(1).to_pylist(), batch.column(2).to_numpy()
                for lang in set(of_row.tolist()):
                    own = np.flatnonzero(of_row == lang)
                    total[:, lang] += vocabulary.lattice([words[i] for i in own]).expected(counts[own], weights[:, [lang]])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(piece), pa.array(total[piece, lang])], ["lang", "piece", "n"])

        rows = dealt.mapInArrow(expect, "lang long, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full_like(probabilities, smoothing)
        counts[rows["lang"], rows["piece"]] += rows["n"]
        probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(pieces, langs, shares / shares.sum() if langs else shares, probabilities)
