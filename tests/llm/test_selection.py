import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import decontaminate, hilbert, licenses, mixing, quality_model, quality_rules, toxicity
from feedloom.session import work_path


def test_license_phrases_equal_a_plain_search(corpus, odd):
    texts = ["All rights\nreserved. cc-by CC BY all rights", "x " * 70 + "General Public License", "released under this MIT license", "Licensed under the Apache License, Version 2.0!", "by cc"]
    phrases = {tuple(p.split()): label for p, label in licenses.PHRASES.items()}
    docs = corpus([*texts, *(r["text"] for r in odd.collect())])
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        places = [(i, phrases[p]) for i in range(len(words)) for p in phrases if tuple(words[i : i + len(p)]) == p]
        row = found[r["doc_id"]]
        assert (row["n_words"], list(zip(row["places"], row["place_labels"], strict=True))) == (len(words), places)
    assert found[3]["notice_labels"] == ["apache-2.0"] and found[4]["notice_labels"] == []
    assert licenses.scan_licenses(odd.limit(0)).count() == 0


def test_notices_in_other_words(corpus):
    texts = {
        "Licensed under the MIT License": ["mit"],
        "Apache License 2.0": ["apache-2.0"],
        "You may use it under the terms of the GNU GPL v3.": ["gpl-3.0"],
        "This code has a BSD 3-Clause license": ["bsd"],
        "The above copyright notice and this permission notice must be included in all copies or substantial portions": ["mit"],
        "Sie kam mit einer License": [],
    }
    found = {r["doc_id"]: r for r in licenses.scan_licenses(corpus(list(texts))).collect()}
    assert [found[i]["notice_labels"] for i in range(len(texts))] == list(texts.values())
    assert not any(found[i]["places"] for i in range(len(texts)))


def test_filters_keep_every_block_that_contains_enough(prose):
    notices = {prose(i, 10): str(i) for i in range(20)}
    templates = licenses.Templates({}, notices, 0.7, {})
    words = licenses.words_of(" ".join(" ".join(t.split()[i % 3 :]) + prose(99, i) for i, t in enumerate(notices)).encode())
    found = {(number, begin) for number, begin, _ in templates.matches(words)}
    blocks = range(0, len(words), templates.stride)
    expected = {(n, b) for b in blocks for n, (*_, t, needed) in enumerate(templates.entries) if len(t.intersection(words[b : b + 2 * templates.stride])) >= needed}
    assert expected and found == expected


def test_changed_numbers_and_names_are_still_leaks(corpus, odd, prose):
    question = "A train leaves the old station with 12 wagons and drives for 90 km until Maria gets off, then {} more wagons join the 12 wagons."
    asked, other = question.format(4), question.replace("12", "31").replace("90", "75").replace("Maria", "Jonas").format(8)
    mixed_up = question.replace("12", "31", 1).format(4)
    docs = corpus([f"{prose(1)}. {asked}", f"{prose(2)}. {other} {prose(3)}", mixed_up, prose(4), *(r["text"] for r in odd.collect())])
    benchmark = corpus([asked, prose(5), None, ""]).withColumnRenamed("doc_id", "item_id")
    rows = {(r["doc_id"], r["item_id"]): r for r in decontaminate.leaked_items(docs, benchmark).collect()}
    # One edited number does not hide the rest of a copy.
    assert set(rows) == {(0, 0), (1, 0), (2, 0)}
    assert [rows[i, 0]["verbatim"] for i in range(3)] == [True, False, False] and rows[2, 0]["share"] < 1
    assert decontaminate.leaked_items(docs.limit(0), benchmark).count() == decontaminate.leaked_items(docs, benchmark.limit(0)).count() == 0


def test_names_that_open_sentences_may_change(corpus, prose):
    question = "Tom has 12 apples. Anna has 3 apples. Tom gives Anna 4 apples. Anna eats 2 apples. How many apples does Anna have?"
    renamed = question.replace("Tom", "Sam").replace("Anna", "Julia")
    docs = corpus([renamed, f"{prose(1)} {renamed.replace('12', '15')}", f"{prose(2)}. Yesterday {question}", prose(3)])
    leaks = decontaminate.leaked_items(docs, corpus([question]).withColumnRenamed("doc_id", "item_id")).collect()
    assert {r["doc_id"]: r["verbatim"] for r in leaks} == {0: False, 1: False, 2: True}
    assert min(r["share"] for r in leaks) > 0.6


def test_long_excerpts_of_long_items_are_leaks(corpus, prose):
    item = prose(1, 250).split()
    docs = corpus([f"{prose(2)} {' '.join(item[100:160])} {prose(3)}", " ".join(item[100:130] + item[170:200])])
    leaks = decontaminate.leaked_items(docs, corpus([" ".join(item)]).withColumnRenamed("doc_id", "item_id")).collect()
    assert [(r["doc_id"], r["verbatim"], r["share"] < 0.3) for r in leaks] == [(0, True, True)]


def test_short_items_and_sums_are_found_word_for_word(corpus, prose):
    asked = ["Who wrote the play Romeo and Juliet?", "Evaluate 3 + 4 * 12 - 7 / 2 + 5 * 9 - 6 + 8"]
    docs = corpus([f"{prose(1)} {asked[0].lower()} {prose(2)}", f"{prose(3)}. {asked[1]}. {prose(4)}", asked[0].replace("Juliet", "Anna"), asked[1].replace("+", "*"), asked[1].replace("12", "13")])
    leaks = decontaminate.leaked_items(docs, corpus(asked).withColumnRenamed("doc_id", "item_id")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["share"], r["verbatim"]) for r in leaks) == [(0, 0, 1.0, True), (1, 1, 1.0, True)]


def test_number_words_may_change(corpus, prose):
    question = "Three friends share seven apples and each of them eats two of the apples before noon."
    changed = question.replace("Three", "Six").replace("seven", "nineteen").replace("two", "three")
    leaks = decontaminate.leaked_items(corpus([f"{prose(1)}. {changed} {prose(2)}", prose(3)]), corpus([question]).withColumnRenamed("doc_id", "item_id")).collect()
    assert [(r["doc_id"], r["verbatim"], r["short_item"]) for r in leaks] == [(0, False, False)]


def test_items_of_few_words_are_marked(corpus, prose):
    leaks = decontaminate.leaked_items(corpus([f"{prose(1)} yes {prose(2)}", prose(3)]), corpus(["Yes"]).withColumnRenamed("doc_id", "item_id")).collect()
    assert [(r["doc_id"], r["short_item"]) for r in leaks] == [(0, True)]


def test_windows_of_texts_taken_together_are_those_of_each(prose):
    texts = [b"", b"12", b"... --", b"km Anna has 3 apples", *(f"{prose(i, 9)} {i}. Tom km. Anna {prose(i, 12)} yes yes".encode() for i in range(4)), b"yes"]
    alone = lambda of_texts: [of_texts([text])[0] for text in texts]
    items = decontaminate.template_windows(8, 5)
    found = items(texts)
    assert found == alone(items) and [row[0] for row in found[:4]] == [0, 1, 0, 1]
    held = np.unique(np.array([h for row in found for h in row[1]], np.int64).view(np.uint64))
    documents = decontaminate.template_windows(8, 5, held, sorted({row[5] for row in found} - {0}))
    assert documents(texts) == alone(documents) and all(set(item[1]) <= set(doc[1]) for item, doc in zip(found, documents(texts), strict=True))


def test_one_value_changed_in_many_ways_is_no_leak(corpus, prose):
    words = prose(1, 40).split()
    numbered = lambda number: " ".join(f"{number(i)} {w}" if i % 5 == 0 else w for i, w in enumerate(words))
    docs = corpus([numbered(lambda i: 31), numbered(lambda i: 100 + i)])
    benchmark = corpus([numbered(lambda i: 12)]).withColumnRenamed("doc_id", "item_id")
    assert [r["doc_id"] for r in decontaminate.leaked_items(docs, benchmark).collect()] == [0]


def test_toxic_words_are_learned_folded_and_excused(spark, corpus, odd, prose):
    # "grumf" and "blarg" are insults made up for the test.
    texts = [prose(i) + (f" {prose(i + 500, 1)} grumf {prose(i)} blargo" if i % 4 == 0 else "") for i in range(120)]
    docs = corpus(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0), None) for i in range(120)] + [(5000, None, None)], "doc_id long, toxic int, text string")
    lexicon = toxicity.learn_lexicon(docs, labels, exceptions=("grumf cake",))
    new = corpus([prose(900) + " GRUMF", prose(901) + " grümf", prose(902) + " g\u00adru\u0308m\u200bf" + " bl4rg0", prose(903), prose(904) + " grumf cake", *(r["text"] for r in odd.collect())])
    scores = {r["doc_id"]: r["s"] for r in new.select("doc_id", lexicon.score("text").alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in (0, 1, 2)) >= 0.4 > max(s for i, s in scores.items() if i > 2)
    trained = docs.select((lexicon.score("text") >= 0.5).cast("int").alias("p"), (F.col("doc_id") % 4 == 0).cast("int").alias("t"))
    assert trained.where("p <> t").count() == 0
    assert toxicity.learn_lexicon(docs.limit(0), labels.limit(0)).weights == {}


def test_statistics_of_repeated_windows(corpus, odd, prose):
    twelve = prose(1, 12)
    texts = [f"{twelve} {twelve}", f"{twelve} x {twelve} {twelve}", "a " * 30, "a b c d e f g h", "one\n\none\n \none #*$", *(r["text"] for r in odd.collect())]
    for r in corpus(texts).select("text", quality_rules.text_statistics("text").alias("s")).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        s = r["s"]
        assert (s["words"]["n_words"], s["words"]["word_chars"], s["words"]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (s["n_symbols"], s["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_cutoffs_follow_the_exact_binomial(spark, odd):
    rows = spark.createDataFrame([(k, n) for n in (5, 400, 30_000) for k in (0, 1, 3, 250)], "k long, n long").where("k <= n")
    for r in rows.select("k", "n", quality_rules.few_errors_probability(F.col("k"), F.col("n"), 0.01).alias("p")).collect():
        exact = sum(math.exp(math.lgamma(r["n"] + 1) - math.lgamma(i + 1) - math.lgamma(r["n"] - i + 1) + i * math.log(0.01) + (r["n"] - i) * math.log(0.99)) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(exact, rel=1e-6, abs=1e-12)
    # 3,000 good documents of "a", ten of which are above 0.05; "b" has too few.
    shares = [("a", 0.2 if i < 10 else 0.03) for i in range(3000)] + [("b", 0.0)] * 20
    judged = spark.createDataFrame(shares, "stratum string, symbols double").selectExpr("*", *(f"0D as {rule}" for rule in quality_rules.RULES if rule != "symbols"))
    cuts = {(r["stratum"], r["rule"]): r["cutoff"] for r in quality_rules.safe_cutoffs(judged, 0.01, 0.05, quality_rules.CUTOFFS).collect()}
    assert cuts == {("a", rule): 0.05 if rule == "symbols" else 0.01 for rule in quality_rules.RULES}


def test_all_rules_together_reject_few_good_documents(spark, odd):
    # Each rule has 50 good documents of 8,000 above its cutoffs: 0.6 % for one rule but 2.5 % for all.
    signs = {0: " # # #", 1: "\nsame line\nsame line", 2: " one two three four five six seven eight" * 2, 3: " ! ! !"}
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a plain text of some words"), *(F.when(F.col("id") % 160 == 40 * k, F.lit(sign)).otherwise("") for k, sign in signs.items())).alias("text"), F.lit("en").alias("lang"))
    judged = quality_rules.judge_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert judged.where("size(rejected_by) > 0").count() <= 80
    labels = odd.select("doc_id", F.lit(1).alias("quality"), F.lit("x").alias("text"))
    assert quality_rules.judge_quality(odd, labels).where("size(rejected_by) = 0").count() == odd.count()
    assert quality_rules.judge_quality(odd.limit(0), labels.limit(0)).count() == 0


def test_quality_model_tells_unseen_texts_apart(spark, corpus, odd, prose):
    texts = [prose(i) if i % 3 else prose(i).replace(" ", "$$$ ") for i in range(150)]
    docs = corpus(texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(91, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, labels).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored) and len(scored) == 150
    assert {r["score"] for r in quality_model.score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_quality(odd.limit(0), labels).count() == 0


def test_curve_steps_to_neighbours():
    for size, bits in ((2, 3), (3, 3)):
        cells = sorted(itertools.product(range(1 << bits), repeat=size), key=lambda c: hilbert.hilbert_index(c, bits))
        assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in itertools.pairwise(cells))


def test_shards_are_even_and_whole(spark, corpus, odd, prose):
    docs = corpus([*(prose(i, 5 + i) for i in range(30)), *(r["text"] for r in odd.collect())])
    folder = work_path(spark, "shards")
    places = {r["doc_id"]: (r["shard"], r["slot"]) for r in hilbert.write_shards(docs, folder, 8).collect()}
    slots = {s: sorted(slot for shard, slot in places.values() if shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) for v in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    written = spark.read.schema("doc_id long, text string, shard int").parquet(folder).collect()
    assert {r["doc_id"]: (r["text"], r["shard"]) for r in written} == {r["doc_id"]: (r["text"], places[r["doc_id"]][0]) for r in docs.collect()}
    assert hilbert.write_shards(docs.limit(0), work_path(spark, "shards"), 8).count() == 0


def _shared_by_rounds(sizes, weights, budget, most):
    """Targets by sharing what is above a limit again and again."""
    targets, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    left = budget * sum(sizes.values())
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = sum(max(0.0, targets[s] - most * sizes[s]) for s in open_)
        open_ = {s for s in open_ if targets[s] < most * sizes[s]}
        targets = {s: min(t, most * sizes[s]) for s, t in targets.items()}
    return targets


def test_mix_meets_its_targets(corpus, odd, prose):
    docs = corpus([(prose(i, 20 + i % 30), [None, "a", "b", "B"][min(i % 9, 3)]) for i in range(600)] + [(None, "a"), ("", "z")])
    rows = mixing.allocate(docs, (3, 1, 2), 1.5, 2.0).collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 2 for r in rows)
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    expected = _shared_by_rounds(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2.0)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= 25 for s in sizes)
    again = mixing.allocate(docs.repartition(7), (3, 1, 2), 1.5, 2.0).collect()
    assert {r["doc_id"]: r["copies"] for r in rows} == {r["doc_id"]: r["copies"] for r in again}
    mixed = mixing.mix(docs, (3, 1, 2), 1.5, 2.0)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    unnamed = docs.limit(20).withColumn("doc_id", F.when(F.col("doc_id") != 3, F.col("doc_id")))
    assert mixing.mix(unnamed, (1,), 2.0, 2.0).count() == 40
    assert mixing.allocate(odd, (1,)).count() == odd.count() and mixing.mix(odd.limit(0), (1,)).count() == 0
