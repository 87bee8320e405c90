"""License scan: an exact set-similarity join of text blocks with license templates.

Templates and blocks are sets of words in one order, the rarest word of the corpus
first.  A block that contains enough of a template must share a word among the
first few of both (prefix filter), have enough words (length filter) and enough
words left after the shared one (positional filter); only what passes is compared.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import text_column

#: Phrases that count only where their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Common license notices, found also with some words changed.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license": "apache-2.0",
    "redistributions of source code must retain the above copyright notice this list of conditions": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution license": "creative-commons",
}
#: Names of licenses, which tell a notice however the words around them are chosen.
NAMES = {
    "mit license": "mit",
    "mit licence": "mit",
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "apache license v2 0": "apache-2.0",
    "apache 2 0 license": "apache-2.0",
    "general public license version 3": "gpl-3.0",
    "general public license v3": "gpl-3.0",
    "gpl version 3": "gpl-3.0",
    "gpl v3": "gpl-3.0",
    "gplv3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "mozilla public license version 2 0": "mpl-2.0",
    "mozilla public license v 2 0": "mpl-2.0",
    "mozilla public license 2 0": "mpl-2.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "creative commons attribution": "creative-commons",
}
#: Words of all templates together; every task holds them.
MOST_WORDS = 1_000_000
#: Keeps a-z, digits and all bytes of other scripts, lower-cases A-Z and turns the rest into spaces.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The lower-case words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class Templates:
    """Templates indexed by the words that any matching block must begin with."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], threshold: float, frequency: Mapping[bytes, int], names: Mapping[str, str] | None = None) -> None:
        listed = [(words_of(t.encode()), label, True) for t, label in phrases.items()]
        listed += [(words_of(t.encode()), label, False) for t, label in notices.items()]
        self.first_name = len(listed)
        listed += [(words_of(t.encode()), label, True) for t, label in (names or {}).items()]
        self.vocabulary = {w for words, _, _ in listed for w in words}
        self.rank = {w: i for i, w in enumerate(sorted(self.vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
        self.stride = max(map(len, (words for words, _, _ in listed)), default=1)
        self.entries, self.index = [], defaultdict(list)
        for words, label, exact in listed:
            ordered = sorted(set(words), key=self.rank.__getitem__)
            needed = len(ordered) if exact else math.ceil(threshold * len(ordered) - 1e-9)
            for place, word in enumerate(ordered[: len(ordered) - needed + 1]):
                self.index[word].append((len(self.entries), place))
            self.entries.append((words, label, exact, frozenset(ordered), needed))
        self.least = min((needed for *_, needed in self.entries), default=1)

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, float]]:
        """(template, first word of the block, share of the template in it) for every match.

        Blocks are twice as long as the longest template and overlap by half, so
        that any stretch as long as a template lies whole in one of them.
        """
        if not self.index.keys() & set(words):
            return
        starts = {p // self.stride * self.stride for p, w in enumerate(words) if w in self.index}
        for begin in sorted(starts | {s - self.stride for s in starts if s}):
            block = sorted(self.vocabulary.intersection(words[begin : begin + 2 * self.stride]), key=self.rank.__getitem__)
            compared = set()
            for at, word in enumerate(block[: max(0, len(block) - self.least + 1)]):
                for number, place in self.index.get(word, ()):
                    _, _, _, template, needed = self.entries[number]
                    if number not in compared and min(len(template) - place, len(block) - at) >= needed:
                        compared.add(number)
                        shared = len(template.intersection(block))
                        if shared >= needed:
                            yield number, begin, shared / len(template)

    def scan(self, text: bytes) -> tuple[int, list[int], list[str], list[str], list[float]]:
        """Number of words, places and labels of phrases, labels and shares of notices and names."""
        words = words_of(text)
        places: dict[int, str] = {}
        shares: dict[str, float] = {}
        for number, begin, share in self.matches(words):
            template, label, exact, _, _ = self.entries[number]
            if not exact:
                shares[label] = max(share, shares.get(label, 0.0))
                continue
            for p in range(begin, min(begin + 2 * self.stride, len(words)) - len(template) + 1):
                if words[p : p + len(template)] == template:
                    if number < self.first_name:
                        places[p] = label
                    else:
                        shares[label] = 1.0
        return len(words), sorted(places), [places[p] for p in sorted(places)], list(shares), list(shares.values())


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, threshold: float = 0.9, names: Mapping[str, str] = NAMES) -> DataFrame:
    """Find license phrases and notices in every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``phrases``,
    ``notices`` and ``names`` map a text to its label; a name counts as a whole notice.  Returns one row per document: doc_id,
    n_words, places (word numbers where phrases begin), place_labels, notice_labels
    and notice_shares (of the template found in one block, ``threshold`` at least).
    Null and empty texts have no words and no matches; an empty table gives an
    empty table.
    """
    vocabulary = frozenset(w for text in (*phrases, *notices, *names) for w in words_of(text.encode()))
    if len(vocabulary) > MOST_WORDS:
        raise ValueError(f"the templates have {len(vocabulary)} words; {MOST_WORDS} are allowed")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(r["word"]): r["n"] for r in counts.collect()}

    def start() -> Callable[[bytes], tuple]:
        return Templates(phrases, notices, threshold, frequency, names).scan

    scanned = text_column(start, "n_words long, places array<bigint>, place_labels array<string>, notice_labels array<string>, notice_shares array<double>")
    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")
