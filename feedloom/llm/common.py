"""Helpers shared by the text operators: table readers, staged tables and per-text columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom.session import table_path, work_path

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: Results handed back to Spark at a time, so that a worker never holds those of a whole batch.
_SLICE = 500
#: What the last operator keeps in this Python worker.
_kept: dict[tuple, Any] = {}


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A stored table of the corpus folder, read by Spark from whatever store holds it."""
    return spark.read.parquet(table_path(tables, name))


def staged(df: DataFrame, name: str, folders_by: tuple[str, ...] = (), **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    ``folders_by`` names columns of few values, each of which gets a folder of its own.

    Later uses read the stored rows instead of computing them again, also after
    an executor is lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.options(**options).partitionBy(*folders_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def release_memory() -> None:
    """Hand memory that this Python worker has freed back to the system.

    Workers live as long as their executor, and each operator frees whole batches of texts.
    """
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError):  # only the GNU C library has this function
        ctypes.CDLL(None).malloc_trim(0)


def remembered(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, kept in the Python worker from task to task.

    A worker keeps one such object, that of the last operator, so that the memories
    of several operators in a session do not add up.
    """
    key = (make.__module__, make.__qualname__, *args)
    if key not in _kept:
        _kept.clear()
        release_memory()
        _kept[key] = make(*args)
    return _kept[key]


def text_column(start: Callable[[], Callable[..., tuple]], fields: str) -> Callable[..., Column]:
    """A struct column computed from each whole text, and further columns, in Python.

    ``start`` runs once per task and returns the function of one text, given as
    UTF-8 bytes (a null text is empty); that returns one value per field.
    """
    returns = T.StructType.fromDDL(fields)

    def results(of_text: Callable[..., tuple], columns: list[pd.Series]) -> pd.DataFrame:
        rows = [of_text(*row) for row in zip(*columns, strict=True)]
        return pd.DataFrame(dict(zip(returns.names, map(list, zip(*rows, strict=True)), strict=True)))

    @F.pandas_udf(returns)
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        of_text = start()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for begin in range(0, len(columns[0]), _SLICE):
                yield results(of_text, [c.iloc[begin : begin + _SLICE] for c in columns])
            del batch, columns
            release_memory()

    def column(text: str | Column, *others: str | Column) -> Column:
        return run(F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")), *others)

    return column


def texts_column(start: Callable[[], Callable[[list[bytes]], list[tuple]]], fields: str, slice_bytes: int) -> Callable[[str | Column], Column]:
    """Like ``text_column``, for a function that takes many texts at once and returns a tuple for each.

    It gets about ``slice_bytes`` of text at a time, so that a batch of long texts is not held as a whole.
    """
    returns = T.StructType.fromDDL(fields)

    @F.pandas_udf(returns)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        of_texts = start()
        for batch in batches:
            for _, texts in batch.groupby(batch.map(len).cumsum() // slice_bytes):
                yield pd.DataFrame(of_texts(texts.tolist()), columns=returns.names)
            del batch, texts
            release_memory()

    return lambda text: run(F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")))
