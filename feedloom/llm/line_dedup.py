"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters.

An index knows which documents hold which lines.  Documents can be added and taken
out again, and the repeated lines follow.  The filters hold the lines repeated often
enough to be dropped, so that only a corpus's likely repeats are looked up in the
exact tables.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import BLANKS, staged, text_column
from feedloom.llm.cuckoo import CuckooFilter

#: Repeated lines for each shard when an index is made.
SHARD_LINES = 500_000
#: A shard's references are read in parts of about so many lines, and in 16 parts at least, so that a line of very many
#: documents is not one task's work.
PART_LINES = 4_000_000


def line_key(line: bytes, least_chars: int) -> bytes:
    """The 128-bit key of a line, without blanks around it and with A-Z as a-z; empty if it is short."""
    line = line.strip(BLANKS.encode()).lower()
    if len(line) < least_chars or len(line) < 4 * least_chars and len(line.decode("utf-8", "replace")) < least_chars:
        return b""
    return xxhash.xxh3_128_digest(line)


def _hash(key: str = "key") -> Column:
    """The filters' 64-bit hash of a key."""
    return F.xxhash64(key)


@dataclass(frozen=True)
class LineIndex:
    """Which documents hold which long lines.

    ``references`` (key, doc_id) has one row per line and document, ``counts``
    (key, shard, n_docs, keeper) one per line, with its largest doc_id, and ``filters``
    (shard, marks) the cuckoo filter of each shard's lines in ``least_docs`` documents
    or more.  The methods return a new index; the old one stays valid.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least_chars: int = 40
    least_docs: int = 5

    @classmethod
    def of(cls, docs: DataFrame, least_chars: int = 40, least_docs: int = 5) -> LineIndex:
        """An index of documents (doc_id, text); other columns are ignored."""
        references = staged(_references(docs, least_chars), "line-references")
        counts = staged(references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")), "line-counts")
        shards = 1 + counts.where(F.col("n_docs") >= least_docs).count() // SHARD_LINES
        counts = counts.withColumn("shard", F.pmod(_hash(), F.lit(shards)).cast("int"))
        empty = docs.sparkSession.createDataFrame([], "shard int, marks binary")
        index = cls(references, counts, empty, shards, least_chars, least_docs)
        return replace(index, filters=index._filters(counts.limit(0), counts))

    def insert(self, docs: DataFrame) -> LineIndex:
        """Add documents; what the index has of them already does not count again."""
        new = _references(docs, self.least_chars).join(self.references, ["key", "doc_id"], "left_anti")
        return self._with(staged(self.references.unionByName(new), "line-references"), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take out documents (doc_id); the index is then as if they had never been added."""
        gone = self.references.join(doc_ids, "doc_id", "left_semi")
        return self._with(staged(self.references.join(doc_ids, "doc_id", "left_anti").select("key", "doc_id"), "line-references"), gone)

    def _with(self, references: DataFrame, changed: DataFrame) -> LineIndex:
        """The index with new references, of which only ``changed`` lines are counted again."""
        keys = staged(changed.select("key").distinct(), "changed-lines")
        again = references.join(keys, "key", "left_semi").groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        again = staged(again.withColumn("shard", F.pmod(_hash(), F.lit(self.shards)).cast("int")), "line-counts")
        before = self.counts.join(keys, "key", "left_semi")
        counts = staged(self.counts.join(keys, "key", "left_anti").unionByName(again), "line-counts")
        return replace(self, references=references, counts=counts, filters=self._filters(before, again))

    def _filters(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """The filters once lines that were repeated before, and are not now, have gone, and new ones come."""
        often = F.col("n_docs") >= self.least_docs
        was, now = (df.where(often).select("shard", "key") for df in (before, after))
        signed = now.join(was, "key", "left_anti").withColumn("sign", F.lit(1)).unionByName(was.join(now, "key", "left_anti").withColumn("sign", F.lit(-1)))

        def update(filters: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
            added, removed = (changes["hash"][changes["sign"] == sign].to_numpy(np.int64) for sign in (1, -1))
            held = CuckooFilter.load(filters["marks"].iloc[0]) if len(filters) else CuckooFilter.sized(len(added))
            held.remove(np.sort(removed))
            held.add(np.sort(added))
            shard = (filters if len(filters) else changes)["shard"].iloc[0]
            return pd.DataFrame({"shard": [shard], "marks": [held.dump()]})

        changes = signed.select("shard", _hash().alias("hash"), "sign").groupBy("shard")
        return staged(self.filters.groupBy("shard").cogroup(changes).applyInPandas(update, "shard int, marks binary"), "line-filters")

    def repeated(self) -> DataFrame:
        """(doc_id, key): the lines to drop from each document, in all but the largest doc_id."""
        shard = F.pmod(_hash(), F.lit(self.shards)).cast("int")
        parts = 16 + self.references.count() // (self.shards * PART_LINES)
        lines = self.references.select(shard.alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"), "doc_id", "key", _hash().alias("hash"))
        each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")))
        marks = self.filters.select("shard", each.alias("part"), F.lit(0).cast("bigint").alias("hash"), "marks")
        # Each part of a shard begins with the shard's filter, and is then read in batches.
        dealt = lines.unionByName(marks, allowMissingColumns=True).repartition("shard", "part").sortWithinPartitions("shard", F.col("marks").isNull())
        likely = dealt.mapInArrow(_listed, self.references.select("doc_id", "key").schema)
        often = self.counts.where(F.col("n_docs") >= self.least_docs).select("key", "keeper")
        return likely.join(often, "key").where("doc_id <> keeper").select("doc_id", "key")


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that their shard's filter contains; a shard without a filter has no repeated lines."""
    shard, held = None, None
    for batch in batches:
        shards, hashes = batch.column("shard").to_numpy(), batch.column("hash").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
        found = np.zeros(len(shards), bool)
        for start, end in itertools.pairwise(starts):
            if start < end and shards[start] != shard:
                marks = batch.column("marks")[start].as_py()
                shard, held = shards[start], None if marks is None else CuckooFilter.load(marks)
            if held is not None:
                found[start:end] = held.contains(hashes[start:end])
        found &= batch.column("marks").is_null().to_numpy(zero_copy_only=False)
        yield batch.select(["doc_id", "key"]).filter(pa.array(found))


def _references(docs: DataFrame, least_chars: int) -> DataFrame:
    def start() -> Callable[[bytes], tuple]:
        return lambda text: (list({line_key(line, least_chars) for line in text.split(b"\n")} - {b""}),)

    keys = text_column(start, "keys array<binary>")
    return docs.select("doc_id", F.explode(keys("text")["keys"]).alias("key")).select("key", "doc_id")


def drop_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Documents without the lines that the index calls repeated.

    Takes doc_id, which must be unique, and text; other columns are ignored.  Returns
    doc_id, text, n_lines (before) and n_dropped.  Lines are split at line feeds; a null or
    empty text has one empty line.  Short lines always stay.
    """
    dropped = index.repeated().groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    least = index.least_chars

    def start() -> Callable[[bytes, list[bytes] | None], tuple]:
        def rewrite(text: bytes, keys: list[bytes] | None) -> tuple[str, int, int]:
            lines = text.split(b"\n")
            kept = lines
            if keys is not None:
                gone = {bytes(key) for key in keys}
                kept = [line for line in lines if line_key(line, least) not in gone]
            return b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)

        return rewrite

    rewritten = text_column(start, "text string, n_lines long, n_dropped long")
    return docs.select("doc_id", "text").join(dropped, "doc_id", "left").select("doc_id", rewritten("text", "keys").alias("r")).select("doc_id", "r.*")
