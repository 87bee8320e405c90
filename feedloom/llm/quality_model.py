"""Quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics of whole texts.  Its
covariance is shrunk towards the pooled one and its diagonal, so that it can be
inverted however few or alike the labelled texts are.  The score compares the
log densities, from Mahalanobis distances under Cholesky factors kept by each task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.common import staged, text_column

#: Number of statistics of a text.
SIZE = 12
_LOWER, _UPPER, _DIGIT, _BLANK = slice(97, 123), slice(65, 91), slice(48, 58), [9, 10, 11, 12, 13, 32]
_SIGNS = [i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,!"]


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of a UTF-8 text; an empty text has those of no words."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    share = lambda x, of=size: math.log(x / of + 0.001)
    distinct = len(set(words))
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    lines = text.split(b"\n")
    return [
        math.log1p(len(words)),
        math.log((size - int(counts[_BLANK].sum())) / n + 1),
        share(int(counts[_UPPER].sum())),
        share(int(counts[_DIGIT].sum())),
        share(int(counts[_SIGNS].sum())),
        share(int(counts[ord("!")])),
        share(int(counts[ord(".")] + counts[ord(",")])),
        share(int(counts[_LOWER].sum() + counts[128:].sum())),
        math.log(distinct / n**0.9 + 0.001),
        share(repeated, n),
        share(len(lines), n),
        share(len(lines) - len(set(lines)), len(lines)),
    ]


def class_moments(known: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Number, mean and covariance of ``features`` for each ``label``, summed where the rows are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + SIZE + SIZE * SIZE))
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            for label in (0, 1):
                x = rows[labels == label]
                sums[label] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], ["label", "sums"])

    parts = known.select("label", "features").mapInArrow(add, "label int, sums array<double>").select("label", F.posexplode("sums"))
    totals = parts.groupBy("label", "pos").agg(F.sum("col").alias("total")).collect()
    moments = {}
    for label in (0, 1):
        sums = np.zeros(1 + SIZE + SIZE * SIZE)
        for row in totals:
            if row["label"] == label:
                sums[row["pos"]] = row["total"]
        if sums[0]:
            mean = sums[1 : 1 + SIZE] / sums[0]
            moments[label] = sums[0], mean, sums[1 + SIZE :].reshape(SIZE, SIZE) / sums[0] - np.outer(mean, mean)
    return moments


def discriminant(moments: dict[int, tuple[float, np.ndarray, np.ndarray]], pooled: float = 0.1, diagonal: float = 0.1, least: float = 0.01) -> Callable[[np.ndarray], np.ndarray]:
    """A function from rows of statistics to the probability of class 1.

    Covariances are mixed with a share ``pooled`` of the mean covariance of both
    classes, then with a share ``diagonal`` of their own diagonal; ``least`` is added to
    each variance.  With one class known, its probability is 1; with none, 0.5.
    """
    if len(moments) < 2:
        certain = float(next(iter(moments), 0.5))
        return lambda rows: np.full(len(rows), certain)
    total = sum(n for n, _, _ in moments.values())
    common = sum(n * c for n, _, c in moments.values()) / total
    classes = []
    for label in (0, 1):
        n, mean, covariance = moments[label]
        shrunk = (1 - pooled) * covariance + pooled * common
        shrunk = (1 - diagonal) * shrunk + diagonal * np.diag(np.diag(shrunk)) + least * np.eye(SIZE)
        factor = np.linalg.cholesky(shrunk)
        classes.append((mean, np.linalg.inv(factor), math.log(n / total) - np.log(np.diag(factor)).sum()))

    def probability(rows: np.ndarray) -> np.ndarray:
        logs = [constant - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, constant in classes]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))

    return probability


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document after learning from all rows of ``labels`` (doc_id, quality 0 or 1).

    Takes doc_id and text; other columns are ignored.  Returns doc_id and score, the
    probability of class 1.  Null and empty texts are scored like a text without
    words.  Rows with a null label are ignored; without labels every score is 0.5.
    """
    features = text_column(lambda: lambda text: (statistics(text),), "features array<double>")
    measured = staged(docs.select("doc_id", features("text")["features"].alias("features")), "text-features")
    known = measured.join(labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id")
    moments = class_moments(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probability = discriminant(moments)
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(rows), pa.float64())], ["doc_id", "score"])

    return measured.mapInArrow(score, f"doc_id {measured.schema['doc_id'].dataType.simpleString()}, score double")
