import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from feedloom.llm import line_dedup
from feedloom.llm.components import connected_components
from feedloom.llm.cuckoo import CuckooFilter
from feedloom.llm.line_dedup import LineIndex, drop_lines
from feedloom.llm.simhash import fingerprint, near_duplicates, near_pairs


def _groups(nodes, links):
    """Smallest member of each node's component, by plain search."""
    of = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_pairs_equal_all_comparisons(spark):
    rng = random.Random(5)
    prints = {0, -1, 1, 3, 7}
    for _ in range(60):
        base = rng.getrandbits(64) - (1 << 63)
        prints |= {base, base ^ 1 << rng.randrange(63), base ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63), base ^ 7 << rng.randrange(60)}
    expected = {(a, b) for a, b in itertools.combinations(sorted(prints), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for segments in (8, 16):
        found = [tuple(sorted(r)) for r in near_pairs(df, 2, segments).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_pairs_are_not_broadcast(spark):
    prints = spark.range(1000).withColumnRenamed("id", "fingerprint")
    plan = near_pairs(prints)._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    labels = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    links.remove((200, 200))
    expected = _groups({n for link in links for n in link}, links)
    assert labels.keys() == expected.keys()
    assert {frozenset(n for n in labels if labels[n] == c) for c in labels.values()} == {frozenset(n for n in expected if expected[n] == c) for c in expected.values()}


def test_near_duplicates_equal_all_comparisons(corpus, odd, prose):
    long = prose(1, 3000)
    texts = [long, long.replace(" ", "  ").upper(), long + " end", prose(2), prose(2), prose(3, 2)]
    docs = corpus([*texts, None, "", " \n"])
    prints = {r["doc_id"]: fingerprint((r["text"] or "").encode()) for r in docs.collect()}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 2]
    rows = near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {i: (prints[i], g) for i, g in _groups(prints, links).items()}
    assert (0, 1) in links and (6, 8) in links
    assert near_duplicates(odd).count() == odd.count() and near_duplicates(odd.limit(0)).count() == 0


def test_cuckoo_filter_forgets_and_never_misses():
    rng = np.random.default_rng(2)
    hashes = rng.integers(-(2**63), 2**63 - 1, 5000)
    kept = CuckooFilter.sized(3000)
    kept.add(hashes[:4000])
    kept.remove(hashes[:1500])
    kept = CuckooFilter.load(kept.dump())
    assert kept.contains(hashes[1500:4000]).all()
    assert kept.contains(hashes[:1500]).mean() < 0.01 and kept.contains(hashes[4000:]).mean() < 0.01
    full = CuckooFilter.sized(1)
    full.add(hashes)
    assert full.contains(hashes).all()


def _kept(docs):
    """Plain form of the rule: each document's lines that stay."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    holders = {}
    for r in docs:
        for line in (r["text"] or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(r["doc_id"])
    gone = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    return {r["doc_id"]: "\n".join(x for x in (r["text"] or "").split("\n") if gone.get(key(x), r["doc_id"]) == r["doc_id"]) for r in docs}


def test_lines_come_back_when_documents_go(spark, corpus, odd, prose):
    shared, accented = prose(1, 12), "é" * 40
    texts = [f"{prose(i)}\n {shared.upper()}\r\n{shared}\nshort\n{accented if i % 2 else accented[:39]}" for i in range(12)]
    docs = corpus([*texts, None, "", "\n"])
    rows = docs.collect()
    index = LineIndex.of(docs)
    assert {r["doc_id"]: r["text"] for r in drop_lines(docs, index).collect()} == _kept(rows)

    fewer = index.delete(docs.where("doc_id >= 4").select("doc_id"))
    first = [r for r in rows if r["doc_id"] < 4]
    assert {r["doc_id"]: r["text"] for r in drop_lines(docs.where("doc_id < 4"), fewer).collect()} == _kept(first) == {r["doc_id"]: r["text"] for r in first}

    again = fewer.insert(docs.where("doc_id >= 2"))
    assert {r["doc_id"]: r["text"] for r in drop_lines(docs, again).collect()} == _kept(rows)
    digest = lambda i: hashlib.sha256(b"".join(sorted(bytes(r["key"]) + str(r["keeper"]).encode() for r in i.counts.collect()))).digest()
    assert digest(again) == digest(index)
    assert drop_lines(odd, LineIndex.of(odd)).count() == odd.count()
    assert drop_lines(odd.limit(0), LineIndex.of(odd.limit(0))).count() == 0


def test_each_line_meets_the_filter_of_its_shard(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 3)
    # Ids beyond 2^53, and more lines than a batch holds; every tenth line is repeated.
    big = 1 << 60
    lines = F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.format_string("line %060d", F.when(i % 10 == 0, i).otherwise(F.col("id") * 100 + i)))
    docs = spark.range(200).select((F.col("id") + big).alias("doc_id"), F.array_join(lines, "\n").alias("text"))
    index = LineIndex.of(docs)
    assert index.shards == 4 and index.repeated().count() == 199 * 10
    left = {r["doc_id"] - big: (r["n_lines"], r["n_dropped"]) for r in drop_lines(docs, index).collect()}
    assert left == {i: (100, 0 if i == 199 else 10) for i in range(200)}


def test_no_table_of_near_duplicates_is_sent_whole_to_every_task(spark, corpus, prose):
    groups = near_duplicates(corpus([prose(i) for i in range(20)] * 2))
    groups.collect()
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
