import random

from pyspark.sql import functions as F

from feedloom.operators.ordered import positions, running_totals


def test_running_totals_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # one group takes about a third of the rows; the others a long tail, one of them null
        g = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", "d", None, ""])
        rows.append((i, g, rnd.randint(0, 50), rnd.randint(-5, 9)))
    df = spark.createDataFrame(rows, "id long, g string, t int, v int").repartition(5)
    got = {r.id: (r.s, r.n) for r in running_totals(df, ["g"], ["t", "id"], {"s": F.col("v"), "n": F.lit(1)}, num_ranges=6).collect()}
    want = {}
    acc = {}
    for i, g, t, v in sorted(rows, key=lambda r: (r[2], r[0])):
        s, n = acc.get(g, (0, 0))
        acc[g] = (s + v, n + 1)
        want[i] = acc[g]
    assert got == want


def test_positions_are_distinct_and_ordered(spark):
    rows = [(i, i % 3, i % 7) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a int, b int")
    out = positions(df, [F.col("a").desc(), "b"]).collect()
    assert sorted(r.pos for r in out) == list(range(1, 501))
    keys = [(-r.a, r.b) for r in sorted(out, key=lambda r: r.pos)]
    assert keys == sorted(keys)
    within = positions(df, ["b", "id"], within=["a"]).collect()
    for a in range(3):
        group = sorted((r for r in within if r.a == a), key=lambda r: r.pos)
        assert [r.pos for r in group] == list(range(1, len(group) + 1))
        assert [(r.b, r.id) for r in group] == sorted((r.b, r.id) for r in group)


def test_next_in_group_matches_brute_force_with_a_hot_group(spark):
    from feedloom.operators.ordered import next_in_group

    rnd = random.Random(3)
    rows, seen = [], set()
    while len(rows) < 2000:
        g = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        o = rnd.randint(0, 5000)
        if (g, o) in seen:
            continue
        seen.add((g, o))
        rows.append((len(rows), g, o))
    df = spark.createDataFrame(rows, "id long, g string, o long").repartition(3)
    got = {r.id: r.nxt for r in next_in_group(df, ["g"], "o", "nxt", num_ranges=5).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        group = sorted((r for r in rows if r[1] == g), key=lambda r: r[2])
        for a, b in zip(group, group[1:] + [None]):
            want[a[0]] = b[2] if b else None
    assert got == want
