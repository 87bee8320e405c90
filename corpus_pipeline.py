"""From raw documents to token files: five stages, each written as Parquet and read by the next.

Toxic documents go, one document of each group of near duplicates stays, documents
that hold benchmark items go, the sources are mixed to target weights, and the
result becomes a token file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedloom.llm import decontaminate, jobs, mixing, simhash, toxicity
from feedloom.llm.common import read, staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from all labels, scores under 0.5."""
    lexicon = toxicity.learn_lexicon(docs, read(spark, sf_dir, "labels"))
    return docs.where(lexicon.score("text") < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Fingerprints take three-word shingles and link at two or fewer differing bits.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    # The copies grow with the corpus, so they are not sent whole to every task.
    copies = groups.where("doc_id <> component_id").select("doc_id").hint("merge")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items; items of one to four words do not count, since clean texts hold them too."""
    leaks = decontaminate.leaked_items(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.where("not short_item").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, at 150 % of the words left; a document taken twice has two rows."""
    return mixing.mix(docs, jobs.MIX_WEIGHTS, budget=1.5, most=2.0)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A token file of the mix, described by one row per document in it."""
    return jobs.written_tokens(spark, docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_leaks),
    ("source_mix", mix_sources),
    ("token_file", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
