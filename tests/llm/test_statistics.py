"""Whitening, collocations and language identification against plain versions."""

import pickle
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import collocations, jobs, language, whitening


def test_whitening_equals_plain_linear_algebra(spark):
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist() + [[1.0] * 6] * 40
    odd = [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [], [1.0, 2.0]]
    table = spark.createDataFrame([(i % 337, v, i) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, index int")
    vectors = table.select("*", whitening.fixed_point("embedding", 64, 1_000_000).alias("x"))
    got = whitening.whiten(vectors, components=4).collect()

    x = np.floor(64 * np.array(rows)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert Counter((r["vec_id"], r["deviation"]) for r in got) == Counter((i % 337, int(d)) for i, d in enumerate(deviations))
    by_row = {(i % 337, int(d)): e for i, (d, e) in enumerate(zip(deviations, expected, strict=True))}
    pairs = np.array([(r["whitened"], by_row[r["vec_id"], r["deviation"]]) for r in got])
    signs = np.sign((pairs[:, 0] * pairs[:, 1]).sum(axis=0))
    assert np.abs(pairs[:, 0] - signs * pairs[:, 1]).max() < 1e-9
    assert {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    assert got[0]["explained"] == pytest.approx((values[::-1] / values.sum())[:4])


def test_whitening_of_few_or_equal_vectors(spark):
    rows = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, x array<long>")
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(rows).collect()] == [(0, []), (0, [])]
    assert whitening.whiten(rows.limit(0)).collect() == []


def plain_collocations(rows, least, most, covered=80):
    found = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                found["und" if lang is None else lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in found.items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + s] for p, a in kept.items() for s in range(2, len(p)) for i in range(len(p) - s + 1) if 100 * a >= covered * f[p[i : i + s]]}
        scored = []
        for p in kept.keys() - inner:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


def test_collocations_equal_a_plain_count(corpus, odd, prose):
    lines = [prose(i, 9) for i in range(12)]
    texts = [" ".join(lines[j % 12].replace(" ", "\t " if j % 5 else " ") + ("", ". ", "\n", " ")[(i + j) % 4] for j in range(i, 3 * i)) for i in range(60)]
    docs = corpus([*texts, "a a a a a a. A, a;a", *(r["text"] for r in odd.collect())])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 3 == 0, "").otherwise(F.col("lang")))
    for least, most in ((2, 50), (30, 7)):
        got = collocations.collocations(docs, least, most).collect()
        assert len(got) > 5 and sorted(map(tuple, got)) == sorted(plain_collocations([(r["text"], r["lang"]) for r in docs.collect()], least, most))
    assert collocations.collocations(docs.limit(0)).collect() == []


def test_chunks_hold_each_place_once(prose):
    text = f"{prose(1, 300)}. {prose(2, 200)}, {prose(1, 300)}"
    chunks = collocations.text_chunks(text.encode())
    tokens = [chunk.split(b" ") for chunk in chunks]
    assert [t for part in tokens for t in part[:-3] if t] == text.lower().replace(".", "").replace(",", "").encode().split()
    assert all(a[-3:] == b[:3] for a, b in zip(tokens, tokens[1:], strict=False))
    # A repeated passage falls into the same chunks.
    assert len(set(chunks)) < 0.8 * len(chunks)


def test_word_probability_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "bab"]
    words = [b"abab", b"a", "xbé".encode(), b"ba" * 40]
    weights = np.random.default_rng(3).random((2, len(pieces) + 1))
    vocabulary = language.Vocabulary(pieces)
    got = vocabulary.lattice(words).word_logs(vocabulary.weights(weights))
    for word, row in zip(words, got, strict=True):
        letters = "▁" + word.decode()
        parts = [letters[i : i + language.PART] for i in range(0, len(letters), language.PART)]
        for lang in (0, 1):

            @cache
            def total(part, lang=lang):
                ends = [(pieces.index(part[:k]), k) for k in range(1, len(part) + 1) if part[:k] in pieces] if part else []
                ends += [(len(pieces), 1)] if part and part[0] not in pieces else []
                return sum(weights[lang, i] * total(part[k:]) for i, k in ends) if part else 1.0

            assert row[lang] == pytest.approx(sum(np.log(total(p)) - len(p) * np.log(0.05) for p in parts))


def test_seen_words_are_kept_for_the_next_task():
    model = language.LanguageModel(["▁", "a", "b"], ["xx", "yy"], np.array([0.5, 0.5]), np.array([[0.2, 0.6, 0.1, 0.1], [0.2, 0.1, 0.6, 0.1]]))
    other = language.LanguageModel(model.pieces, ["yy", "xx"], model.shares, model.probabilities)
    first = model.predictor()
    assert pickle.loads(pickle.dumps(model)).predictor() is first
    assert [lang for lang, _ in first([b"aa ab", b"b", b"12"])] == ["xx", "yy", "und"]
    assert [lang for lang, _ in other.predictor()([b"aa ab", b"b", b"12"])] == ["yy", "xx", "und"]


def test_languages_of_held_out_texts(spark, corpus, odd):
    words = {"xx": "grun blau haus weg und nicht", "yy": "rouge bleu maison chemin et pas"}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 20)), lang, "s") for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame([*rows, (98, "haus", None, "s"), (99, None, "xx", "s")], "doc_id long, text string, lang string, source string")
    pieces = sorted({w[i:j] for w in " ".join(f"▁{w}" for w in " ".join(words.values()).split()).split() for i in range(len(w)) for j in range(i + 1, i + 4)})
    model = language.learn_languages(docs.where("doc_id >= 40"), pieces)
    found = docs.where("doc_id < 40").select("lang", model.predict("text").alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and r["p"]["score"] > 0.9 for r in found)
    got = [r["p"]["lang"] for r in odd.orderBy("doc_id").select(model.predict("text").alias("p")).collect()]
    assert got[:3] == ["und"] * 3 and "und" not in got[3:]
    untaught = language.learn_languages(docs.limit(0), pieces)
    assert {r["p"]["lang"] for r in odd.select(untaught.predict("text").alias("p")).collect()} == {"und"}


def test_registered_columns(spark, sf0001):
    assert jobs.whitened_embeddings(spark, sf0001).where("component = 32").count() == spark.read.parquet(f"{sf0001}/embeddings.parquet").count()
    found = jobs.document_languages(spark, sf0001).join(spark.read.parquet(f"{sf0001}/documents.parquet"), "doc_id").where("held_out")
    assert found.where(F.col("lang_pred") == F.col("lang")).count() >= 0.95 * found.count()
