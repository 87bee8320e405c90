"""Decoding and encoding trades as JSON lines.

Decoding is strict: a line is accepted only when it is one JSON object whose
keys are among the six trade fields, none of them null, with

* ``symbol`` a JSON string,
* ``direction`` exactly ``Buy`` or ``Sell`` and ``exchange`` exactly ``EUREX``,
  ``FTSE`` or ``NASDAQ``,
* ``quantity`` a JSON integer that fits in 32 bits,
* ``price`` a JSON number, or a string holding a decimal number,
* ``timestamp`` a version-1 UUID string.

Missing fields take the defaults ``''``, ``Buy``, ``0``, ``0`` and ``EUREX``; a
missing ``timestamp`` stays null (see ``operators.trade_store`` for assigning one).
Prices keep their exact decimal value, rounded half up to 18 places.

Two JVM parsers are combined: ``try_parse_json`` gives the structure, the key
set, explicit nulls and the JSON type of each field; ``from_json`` with a fixed
schema gives exact values (32-bit integer check, exact decimal price).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.trade_fields import DIRECTIONS, EXCHANGES, UUID_V1_PATTERN
from feedloom.schemas import TRADE_COLUMNS

PRICE_TYPE = "decimal(38,18)"
#: Column with the double nearest to the price as printed, which may have more than 18 places.
PRICE_DOUBLE = "price_double"

# Defaults the trade record gives to fields missing from a line.
FIELD_DEFAULTS = {"symbol": "", "direction": "Buy", "quantity": 0, "price": 0, "exchange": "EUREX"}

PARSE_SCHEMA = (
    "symbol string, direction string, quantity int, price decimal(38,18), exchange string, "
    "timestamp string, _corrupt string"
)
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}

# A decimal number written as text, as accepted for a quoted price.  The patterns
# avoid backslashes because they are embedded in SQL string literals.
DECIMAL_TEXT_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
NUMBER_TYPES_PATTERN = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL[(][0-9]+,[0-9]+[)])$"
INTEGER_TYPES_PATTERN = "^(BIGINT|INT|SMALLINT|TINYINT)$"


def _sql_list(values) -> str:
    return ", ".join("'" + v + "'" for v in values)


def decode_trades(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoded trade to each line.

    Adds ``accepted``, the six trade fields (null on rejected lines), price as
    ``decimal(38,18)``, ``reason`` (null on accepted lines), ``price_double`` (the
    double nearest to the printed price) and ``named_id``, the id text a line names,
    accepted or not.
    """
    fields = _sql_list(TRADE_COLUMNS)
    # The parser ignores text after a value, so the line is parsed as the first of two array
    # elements.  The second is its own hash: a line cannot hold it and so cannot close the array.
    pair = F.expr(f"try_variant_get(try_parse_json(concat('[', `{value}`, ',', xxhash64(`{value}`), ']')), '$', 'array<variant>')")
    m = F.expr(
        f"CASE WHEN size(_pair) = 2 AND try_variant_get(_pair[1], '$', 'bigint') = xxhash64(`{value}`) "
        "THEN try_variant_get(_pair[0], '$', 'map<string,variant>') END"
    )
    j = F.from_json(F.col(value), PARSE_SCHEMA, PARSE_OPTIONS)
    staged = lines.withColumn("_pair", pair).withColumn("_m", m).withColumn("_j", j)

    def has(k: str) -> str:
        return f"array_contains(map_keys(_m), '{k}')"

    def jtype(k: str) -> str:
        return f"schema_of_variant(_m['{k}'])"

    reason = F.expr(
        f"""CASE
        WHEN _m IS NULL THEN 'not a JSON object'
        WHEN size(array_except(map_keys(_m), array({fields}))) > 0 THEN 'unknown field'
        WHEN exists(map_values(_m), x -> is_variant_null(x)) THEN 'null field'
        WHEN _j._corrupt IS NOT NULL THEN 'field of the wrong type'
        WHEN {has('symbol')} AND {jtype('symbol')} != 'STRING' THEN 'symbol is not a string'
        WHEN {has('direction')} AND NOT coalesce(_j.direction IN ({_sql_list(DIRECTIONS)}), false)
             THEN 'unknown direction'
        WHEN {has('exchange')} AND NOT coalesce(_j.exchange IN ({_sql_list(EXCHANGES)}), false)
             THEN 'unknown exchange'
        WHEN {has('quantity')} AND (NOT {jtype('quantity')} RLIKE '{INTEGER_TYPES_PATTERN}' OR _j.quantity IS NULL)
             THEN 'quantity is not a 32-bit integer'
        WHEN {has('price')} AND (_j.price IS NULL OR NOT ({jtype('price')} RLIKE '{NUMBER_TYPES_PATTERN}'
             OR ({jtype('price')} = 'STRING'
                 AND variant_get(_m['price'], '$', 'string') RLIKE '{DECIMAL_TEXT_PATTERN}')))
             THEN 'price is not a number'
        WHEN {has('timestamp')} AND NOT ({jtype('timestamp')} = 'STRING'
             AND coalesce(_j.timestamp RLIKE '{UUID_V1_PATTERN}', false))
             THEN 'id is not a version-1 UUID'
        END"""
    )
    staged = staged.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    ok = F.col("accepted")
    decoded = [
        F.when(ok, F.coalesce(F.col("_j.symbol"), F.lit(FIELD_DEFAULTS["symbol"]))).alias("symbol"),
        F.when(ok, F.coalesce(F.col("_j.direction"), F.lit(FIELD_DEFAULTS["direction"]))).alias("direction"),
        F.when(ok, F.coalesce(F.col("_j.quantity"), F.lit(FIELD_DEFAULTS["quantity"]))).cast("int").alias("quantity"),
        F.when(ok, F.coalesce(F.col("_j.price"), F.lit(FIELD_DEFAULTS["price"]).cast(PRICE_TYPE)))
        .cast(PRICE_TYPE)
        .alias("price"),
        F.when(ok, F.coalesce(F.col("_j.exchange"), F.lit(FIELD_DEFAULTS["exchange"]))).alias("exchange"),
        F.when(ok, F.col("_j.timestamp")).alias("timestamp"),
        F.when(ok, F.coalesce(F.expr("try_cast(try_variant_get(_m['price'], '$', 'string') AS double)"), F.lit(0.0))).alias(PRICE_DOUBLE),
    ]
    named = F.coalesce(
        F.expr("try_variant_get(_m['timestamp'], '$', 'string')"), F.get_json_object(F.col(value), "$.timestamp")
    )
    keep = [c for c in lines.columns]
    return staged.select(*keep, "accepted", *decoded, "reason", named.alias("named_id"))


def keep_where(decoded: DataFrame, flag: Column, columns: list[str]) -> DataFrame:
    """Rows of ``decoded`` where ``flag`` holds, kept by a generator rather than a filter.

    A filter on a decoded column would be pushed below the projection that
    parses the line and would parse it again for each field it mentions; a
    generator keeps the parse in one projection, evaluated once per line.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return decoded.select(F.inline(F.when(flag, F.array(row))))


def accepted_trades(lines: DataFrame, value: str = "value") -> DataFrame:
    """Decoded trades of the accepted lines only (line columns kept, ``value`` dropped)."""
    decoded = decode_trades(lines, value)
    keep = [c for c in lines.columns if c != value] + TRADE_COLUMNS
    return keep_where(decoded, F.col("accepted"), keep)


def rejected_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The rejected lines with their reason, for a quarantine table."""
    decoded = decode_trades(lines, value)
    return keep_where(decoded, ~F.col("accepted"), [*lines.columns, "reason"])


def trade_json(
    symbol: Column | str = "symbol",
    direction: Column | str = "direction",
    quantity: Column | str = "quantity",
    price: Column | str = "price",
    exchange: Column | str = "exchange",
    timestamp: Column | str = "timestamp",
) -> Column:
    """One JSON object with the six trade fields: enums by name, numbers as numbers."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return F.to_json(
        F.struct(
            c(symbol).alias("symbol"),
            c(direction).alias("direction"),
            c(quantity).alias("quantity"),
            c(price).alias("price"),
            c(exchange).alias("exchange"),
            c(timestamp).alias("timestamp"),
        )
    )
