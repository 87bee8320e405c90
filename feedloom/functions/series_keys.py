"""Expressions for series items and store key names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of shard slots of a clustered key-value store.
SLOT_COUNT = 16384

# CRC-16/XMODEM generator polynomial (initial value 0, no reflection).
CRC16_POLY = 0x1021


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def params_entries(params: Column | str = "params") -> Column:
    """A map's entries sorted by name: a comparable form of a params map.

    Maps cannot be compared or grouped in Spark; two maps with the same entries
    in any order give equal sorted entry arrays.
    """
    return F.array_sort(F.map_entries(_col(params)))


def item_identity(date="date", value="value", params="params") -> list[Column]:
    """Columns that make two items equal: date, value and params as a set."""
    return [_col(date), _col(value), params_entries(params)]


def hash_tag(name: Column | str) -> Column:
    """The text between the first '{' and the next '}' when non-empty, else null."""
    tag = F.regexp_extract(_col(name), r"^[^{]*[{]([^}]+)[}]", 1)
    return F.when(tag != "", tag)


def crc16(text: Column | str) -> Column:
    """CRC-16/XMODEM of the UTF-8 bytes of ``text``, bit by bit, as an int."""
    octets = F.transform(
        F.sequence(F.lit(1), F.octet_length(_col(text))),
        lambda i: F.conv(F.hex(F.substring(F.encode(_col(text), "UTF-8"), i, 1)), 16, 10).cast("int"),
    )

    def step_byte(crc, b):
        start = crc.bitwiseXOR(F.shiftleft(b, 8))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(8)),
            start,
            lambda c, _i: F.when(
                c.bitwiseAND(F.lit(0x8000)) != 0,
                F.shiftleft(c, 1).bitwiseXOR(F.lit(CRC16_POLY)).bitwiseAND(F.lit(0xFFFF)),
            ).otherwise(F.shiftleft(c, 1).bitwiseAND(F.lit(0xFFFF))),
        )

    return F.when(F.octet_length(_col(text)) == 0, F.lit(0)).otherwise(F.aggregate(octets, F.lit(0), step_byte))


def key_slot(name: Column | str) -> Column:
    """Shard slot of a key: CRC16 of its hash tag (or the whole name) mod 16384."""
    hashed = F.coalesce(hash_tag(name), _col(name))
    return F.pmod(crc16(hashed), F.lit(SLOT_COUNT)).cast("int")


def glob_to_regex(pattern: str) -> str:
    """Translate a key glob into an anchored Java regex.

    ``*`` is any run of characters, ``?`` one character, ``[abc]`` / ``[a-c]`` /
    ``[^a]`` a character class, and a backslash makes the next character
    literal.  Every other character matches itself.
    """
    out = ["^"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            out.append(_literal(pattern[i + 1]))
            i += 2
        elif ch == "*":
            out.append("[\\s\\S]*")
            i += 1
        elif ch == "?":
            out.append("[\\s\\S]")
            i += 1
        elif ch == "[":
            members, negate, i = _class_members(pattern, i + 1)
            if members:
                out.append("[" + "^" * negate + "".join(members) + "]")
            else:
                out.append("[\\s\\S]" if negate else "(?!)")
        else:
            out.append(_literal(ch))
            i += 1
    out.append("\\z")
    return "".join(out)


def _class_members(pattern: str, i: int) -> tuple[list[str], bool, int]:
    """Members of the class that begins at ``i``, whether it is negated, and where it ends.

    A class may be empty, and a range may be written from its high end; without a
    closing bracket it goes on to the end of the pattern.
    """
    negate = pattern[i : i + 1] == "^"
    i += negate
    members = []
    while i < len(pattern) and pattern[i] != "]":
        if pattern[i] == "\\" and i + 1 < len(pattern):
            i += 1
            members.append(_class_literal(pattern[i]))
        elif pattern[i + 1 : i + 2] == "-" and i + 2 < len(pattern) and pattern[i + 2] != "]":
            low, high = sorted((pattern[i], pattern[i + 2]))
            members.append(_class_literal(low) + "-" + _class_literal(high))
            i += 2
        else:
            members.append(_class_literal(pattern[i]))
        i += 1
    return members, negate, i + 1


def _literal(ch: str) -> str:
    return "\\x{%x}" % ord(ch)


def _class_literal(ch: str) -> str:
    return "\\x{%x}" % ord(ch)
