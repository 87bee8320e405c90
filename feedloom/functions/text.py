"""Tokens and arrival batches of feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 10


def batch_id(received_at: Column | str = "received_at", seconds: int = BATCH_SECONDS) -> Column:
    """Arrival batch of a line: floor(microseconds since the epoch / batch length)."""
    c = F.col(received_at) if isinstance(received_at, str) else received_at
    micros = F.unix_micros(c)
    width = seconds * 1_000_000
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("bigint")


def batch_start(batch: Column | str = "batch_id", seconds: int = BATCH_SECONDS) -> Column:
    c = F.col(batch) if isinstance(batch, str) else batch
    return F.timestamp_micros(c * F.lit(seconds * 1_000_000))


def tokens(value: Column | str = "value") -> Column:
    """The tokens of a line: split at every single space, empty tokens kept.

    Nothing is trimmed, case-folded or normalised; ``'a  b '`` gives
    ``a, '', b, ''`` and an empty line gives one empty token.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, " ", -1)
