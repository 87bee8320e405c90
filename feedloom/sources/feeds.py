"""Streaming readers for the line feeds.

A feed is a folder (or a single file) of Parquet files holding
``line_id, feed, received_at, value`` rows.  New files dropped into the folder
become new input.  ``socket`` and other sources can be named through ``fmt``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import schemas

#: Stored bytes of a feed that one task decodes in a replay; decoded lines take about six times as much.
TASK_BYTES = 8 << 20
#: Lines of a feed that one task decodes in a replay; repeated lines take little room when stored, but all of it when decoded.
TASK_LINES = 150_000


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def line_stream(
    spark: SparkSession,
    path: str,
    feed: int | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    parallelism: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a feed of lines as a stream with the fixed line schema.

    ``feed`` keeps the lines of one feed only, so two feeds stored together can
    be read as two streams.  ``max_files_per_trigger`` bounds a micro-batch.
    ``parallelism`` spreads each micro-batch over that many tasks before the
    CPU-heavy decoding (for feeds stored in a few large files).
    """
    reader = spark.readStream.format(fmt).schema(schemas.FEED_LINE).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet" and _is_file(spark, path):
        # A file source watches a folder; a single stored file is read through a
        # name filter on its folder.
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    stream = reader.load(path)
    if feed is not None:
        stream = stream.where(F.col("feed") == F.lit(feed))
    if parallelism:
        stream = stream.repartition(parallelism)
    return stream


def replay_parallelism(spark: SparkSession, path: str) -> int | None:
    """Tasks to spread a stored feed over when replaying it, or None if its files already suffice.

    At least one for each core, and so many that a task's share does not grow with the feed.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()
    lines = spark.read.schema(schemas.FEED_LINE).parquet(path)
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES), -(-lines.count() // TASK_LINES))
    scanned = lines.rdd.getNumPartitions()
    return tasks if scanned < tasks else None


def text_line_stream(
    spark: SparkSession, feed: int, fmt: str = "text", path: str | None = None, **options: str
) -> DataFrame:
    """Read raw lines from a text folder or a socket (``fmt='socket'`` with ``host`` and ``port``).

    Lines carry only their text; ``feed`` tags them and ``received_at`` is the
    micro-batch time at which they were read.
    """
    reader = spark.readStream.format(fmt).options(**options)
    stream = reader.load(path) if path else reader.load()
    return stream.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.lit(feed).alias("feed"),
        F.current_timestamp().alias("received_at"),
        F.col("value"),
    )


def text_feeds(spark: SparkSession, paths: tuple[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of two folders of plain text as one stream, tagged as feeds 1 and 2."""
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    first, second = (text_line_stream(spark, feed, path=path, **options) for feed, path in enumerate(paths, 1))
    return first.unionByName(second)
