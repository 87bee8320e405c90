"""Trade field checks and time-based id handling as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact names of the two trade enums; any other spelling is invalid.
DIRECTIONS = ("Buy", "Sell")
EXCHANGES = ("EUREX", "FTSE", "NASDAQ")

# A version-1 UUID in 8-4-4-4-12 hex text; the version digit must be 1.  The end is "no
# character follows", since "$" also matches before a last line break; it has no backslash
# because the pattern is embedded in SQL string literals.
UUID_V1_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![^0]|0)"

# 100-nanosecond ticks between the UUID epoch (1582-10-15 00:00 UTC) and 1970-01-01 00:00 UTC.
UUID_EPOCH_TICKS = 122192928000000000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def direction_ok(c: Column | str) -> Column:
    return _col(c).isin(*DIRECTIONS)


def exchange_ok(c: Column | str) -> Column:
    return _col(c).isin(*EXCHANGES)


def is_v1_uuid(c: Column | str) -> Column:
    return _col(c).rlike(UUID_V1_PATTERN)


def uuid_ticks(c: Column | str) -> Column:
    """The 60-bit tick count inside a version-1 id; null for any other text.

    The ticks are the low 12 bits of the third group, then the second group,
    then the first group.
    """
    u = F.lower(_col(c))
    hex_ticks = F.concat(F.substring(u, 16, 3), F.substring(u, 10, 4), F.substring(u, 1, 8))
    return F.when(is_v1_uuid(c), F.conv(hex_ticks, 16, 10).cast("bigint"))


def ticks_to_time(ticks: Column) -> Column:
    """UTC instant of a tick count, floored to the microsecond."""
    micros = F.floor(ticks.cast("decimal(20,0)") / F.lit(10)) - F.lit(UUID_EPOCH_TICKS // 10)
    return F.timestamp_micros(micros.cast("bigint"))


def uuid_time(c: Column | str) -> Column:
    """The instant embedded in a version-1 id; null for any other text."""
    return ticks_to_time(uuid_ticks(c))


def time_based_id(ticks: Column, clock_seq: Column, node: Column) -> Column:
    """Lay out a version-1 UUID (RFC 4122) in lower-case text.

    ``ticks`` is the 60-bit time, ``clock_seq`` a 14-bit number and ``node`` a
    48-bit number; the version and variant bits are set here.
    """
    def hex_of(value: Column, width: int) -> Column:
        return F.lpad(F.lower(F.hex(value)), width, "0")

    time_low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    time_mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    time_hi = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    clock = clock_seq.bitwiseAND(F.lit(0x3FFF)).bitwiseOR(F.lit(0x8000))
    return F.concat_ws(
        "-",
        hex_of(time_low, 8),
        hex_of(time_mid, 4),
        hex_of(time_hi, 4),
        hex_of(clock, 4),
        hex_of(node.bitwiseAND(F.lit(0xFFFFFFFFFFFF)), 12),
    )


def time_to_ticks(ts: Column) -> Column:
    """Tick count of an instant (its microseconds times ten, UUID epoch)."""
    return F.unix_micros(ts) * F.lit(10) + F.lit(UUID_EPOCH_TICKS)


def trade_is_valid(symbol="symbol", direction="direction", quantity="quantity", price="price",
                   exchange="exchange", timestamp="timestamp") -> Column:
    """True for a valid stored trade row, as a plain conjunction.

    Written as ANDed simple predicates so that the null and enum checks reach
    the Parquet scan as pushed filters.
    """
    cond = None
    for c in (symbol, direction, quantity, price, exchange, timestamp):
        check = _col(c).isNotNull()
        cond = check if cond is None else cond & check
    return cond & direction_ok(direction) & exchange_ok(exchange) & is_v1_uuid(timestamp)


def trade_problem(symbol="symbol", direction="direction", quantity="quantity", price="price",
                  exchange="exchange", timestamp="timestamp") -> Column:
    """Why a stored trade row is invalid, or null for a valid row.

    A row is valid when no column is null, direction and exchange are exact enum
    names and the id is a version-1 UUID.
    """
    cols = {"symbol": symbol, "direction": direction, "quantity": quantity, "price": price,
            "exchange": exchange, "timestamp": timestamp}
    reason = None
    for name, c in cols.items():
        check = _col(c).isNull()
        reason = F.when(check, F.lit(f"null {name}")) if reason is None else reason.when(check, F.lit(f"null {name}"))
    return (
        reason.when(~direction_ok(direction), F.lit("unknown direction"))
        .when(~exchange_ok(exchange), F.lit("unknown exchange"))
        .when(~is_v1_uuid(timestamp), F.lit("id is not a version-1 UUID"))
    )


def decimal_to_double(c: Column | str) -> Column:
    """The double nearest to a decimal value.

    Goes through the decimal's text, which Java parses with correct rounding;
    a direct cast can be one unit in the last place off for long decimals.
    """
    return _col(c).cast("string").cast("double")
