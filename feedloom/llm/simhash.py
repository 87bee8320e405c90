"""Near duplicates by SimHash: popcount vectors, a grid range join and an exact check.

Each text gets a 64-bit fingerprint from its word shingles.  Two fingerprints
that differ in ``d`` bits have per-segment bit counts whose Manhattan distance is
at most ``d``, so a range join on the grid of bit counts finds every pair within
the limit, and the bits themselves decide.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import staged, text_column
from feedloom.llm.components import connected_components

_CHUNK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        n = len(words) - shingle_words + 1
    ones = np.zeros(64, np.int64)
    for begin in range(0, n, _CHUNK):
        hashes = np.fromiter((digest(s, 42) for s, _ in zip(shingles, range(min(_CHUNK, n - begin)), strict=False)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def grid_steps(segments: int, distance: int) -> list[int]:
    """Steps between grid cells within a Manhattan distance, one of each opposite pair, 0 first."""
    base = _base(segments, distance)
    steps = {(): 0}
    for i in range(segments):
        steps = {(*v, x): cost + abs(x) for v, cost in steps.items() for x in range(-distance, distance + 1) if cost + abs(x) <= distance}
        steps = {v: c for v, c in steps.items() if next((x for x in v if x), 0) >= 0}
    return sorted((sum(x * base**i for i, x in enumerate(v)) for v in steps), key=lambda s: (s != 0, s))


def _base(segments: int, distance: int) -> int:
    """Values per grid dimension: the bit counts of a segment and a margin on both sides."""
    return 64 // segments + 1 + 2 * distance


def near_pairs(prints: DataFrame, max_bits: int = 2, segments: int = 8) -> DataFrame:
    """All pairs (a, b) of distinct fingerprints (column ``fingerprint``) differing in 1 to ``max_bits`` bits.

    8 segments suit some millions of distinct fingerprints, 16 suit billions:
    more cells with fewer fingerprints each, for more probes of each fingerprint.
    The result is the same.
    """
    base, width = _base(segments, max_bits), 64 // segments
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND((1 << width) - 1)) for i in range(segments)]
    cell = sum(((c.cast("long") + max_bits) * F.lit(base**i) for i, c in enumerate(counts)), F.lit(0).cast("long"))
    home = prints.select(cell.alias("cell"), F.col("fingerprint").alias("a"))
    steps = F.array(*[F.lit(s).cast("long") for s in grid_steps(segments, max_bits)])
    probes = prints.select(cell.alias("from"), F.col("fingerprint").alias("b")).select("from", "b", F.explode(steps).alias("step"))
    probes = probes.select((F.col("from") + F.col("step")).alias("cell"), "b", (F.col("step") == 0).alias("same"))
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (~F.col("same") | (F.col("a") < F.col("b")))
    # Spark takes the probes for as few as the fingerprints and would broadcast them through the driver.
    return home.join(probes.hint("merge"), (home["cell"] == probes["cell"]) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, segments: int = 8) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    fingerprint (signed long) and component_id, the smallest doc_id of the group.
    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; null, empty and blank texts have fingerprint 0 and are compared like
    any other.  Equal fingerprints are compared once, however many documents
    share them.  Repeated rows stay; an empty table gives an empty table.
    """
    of_text = text_column(lambda: lambda text: (fingerprint(text, shingle_words),), "fingerprint long")
    marked = staged(docs.select("doc_id", of_text("text")["fingerprint"].alias("fingerprint")), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(near_pairs(prints.select("fingerprint"), max_bits, segments))
    # Each of these tables grows with the corpus, so none is sent whole to every task.
    member = prints.join(labels.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
