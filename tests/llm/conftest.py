"""Small corpora for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, rank int, key string, fingerprint string"


@pytest.fixture(scope="session")
def corpus(spark):
    """A function from texts, or (text, source) pairs, to documents with extra columns that operators name too."""

    def make(texts):
        rows = [(i, *(t if isinstance(t, tuple) else (t, f"s{i % 3}"))) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en" if i % 2 else None, s, None, 7, 1, "k", "f") for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """A function to invented sentences that are the same for the same seed."""

    def make(seed, words=60):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(words))

    return make


#: Texts that any operator must take: null, empty, blank, one word, odd characters and a very long one.
ODD_TEXTS = [None, "", " \n\t", "word", "é中\x00\x1c  İ.", "long " * 60_000, "word"]


@pytest.fixture(scope="session")
def odd(corpus):
    return corpus(ODD_TEXTS)
