"""The text operators applied to the stored corpus: each job takes (spark, tables folder).

The jobs run over whole tables and whole texts and return one row per document
unless they say otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import collocations, decontaminate, hilbert, language, licenses, line_dedup, mixing, quality_model, quality_rules, simhash, token_files, toxicity, whitening
from feedloom.llm.common import read
from feedloom.session import work_path

#: The tokenizer of the token files, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: The id written after each document.
END_ID = 2
#: The vocabulary of the language models, in the same folder.
PIECES = "piece_bpe_32k.model"
#: Weights of the sources in the mix, by code point and repeating.
MIX_WEIGHTS = (3, 1, 2)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of each document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (of the
    places), base_labels, labels (notices too) and score (largest share of a template).
    """
    found = licenses.scan_licenses(read(spark, tables, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        joined(F.col("place_labels")).alias("base_labels"),
        joined(F.concat("place_labels", "notice_labels")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notice_shares"), F.lit(0.0))).alias("score"),
    )


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Drop lines of 40 characters or more found in 5 documents or more, except in the last of them.

    Returns doc_id, n_lines (before), n_dropped and kept_sha256 (of the text left).
    """
    docs = read(spark, tables, "documents")
    kept = line_dedup.drop_lines(docs, line_dedup.LineIndex.of(docs, least_chars=40, least_docs=5))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of each document: fixed limits first, then the risk-controlled rules."""
    judged = quality_rules.judge_quality(read(spark, tables, "documents"), read(spark, tables, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "rejected_by")
    return counts.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))


def curve_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to 8 shards along a Hilbert curve and describe the files.

    Returns doc_id, size (bytes of text and 1), text_crc32, law (what the shards share
    evenly), shard, slot (place in the shard) and grown_shard (null: shards are not keyed).
    """
    folder = work_path(spark, "shards")
    places = hilbert.write_shards(read(spark, tables, "documents"), folder, shards=8)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    written = spark.read.schema("doc_id long, text string, shard int").parquet(folder)
    described = written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "shard")
    return described.join(places, ["doc_id", "shard"]).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document by a model of two thirds of the labels.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    """
    scored = quality_model.score_quality(read(spark, tables, "documents"), read(spark, tables, "labels").where(~held_out(3, 1)))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from four fifths of the labels.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    """
    docs = read(spark, tables, "documents")
    lexicon = toxicity.learn_lexicon(docs, read(spark, tables, "labels").where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), lexicon.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash groups: doc_id, fingerprint (16 hexadecimal digits) and the group's smallest doc_id."""
    groups = simhash.near_duplicates(read(spark, tables, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, one row per pair: doc_id, item_id, share, verbatim and short_item."""
    return decontaminate.leaked_items(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the mix takes, at 150 % of the corpus and twice a source at most."""
    taken = mixing.allocate(read(spark, tables, "documents"), MIX_WEIGHTS, budget=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def written_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write documents to a token file, read it back and describe what it holds.

    Returns doc_id, start (ids before the document), n_tokens (with the end id) and
    ids_crc32 (of the ids as little-endian 32-bit integers).
    """
    folder = work_path(spark, "token-file")
    # This tokenizer drops white space, so each distinct word needs encoding only once.
    token_files.write_token_file(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, by_word=True)
    ids = token_files.read_token_file(spark, folder)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def corpus_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as a token file, read back: see ``written_tokens``."""
    return written_tokens(spark, read(spark, tables, "documents"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 32 strongest components of each embedding, scaled to variance 1: one row for each.

    Returns vec_id, component (from 1), n (vectors used), deviation (squared distance from
    the mean, in 1 / (64 * n)), whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of all results is from the identity).
    """
    vectors = read(spark, tables, "embeddings").select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("x"))
    rows = whitening.whiten(vectors, components=32)
    each = rows.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def phrase_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest collocations of each language: see ``collocations.collocations``."""
    return collocations.collocations(read(spark, tables, "documents"), least=30, most=2000, covered=80)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document by models of three quarters of the documents.

    Returns doc_id, held_out, lang_pred (``und`` for a text without letters) and score (0 to 1).
    """
    docs = read(spark, tables, "documents")
    pieces = language.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    model = language.learn_languages(docs.where(~held_out(4, 2)), pieces)
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
