"""Message key and value codecs as column expressions.

Keys on the wire are 4-byte big-endian two's-complement integers: 1 is ``00000001``, 256 is
``00000100`` and -1 is ``FFFFFFFF``; null stays null. Values are UTF-8 text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def encode_int32(col: Column) -> Column:
    """Integer column to its 4-byte big-endian form."""
    unsigned = F.pmod(col.cast("long"), F.lit(_TWO_32))
    return F.unhex(F.lpad(F.hex(unsigned), 8, "0"))


def decode_int32(col: Column) -> Column:
    """4-byte big-endian binary to a signed 32-bit integer; null stays null."""
    unsigned = F.conv(F.hex(col), 16, 10).cast("long")
    return F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned).cast("int")


def encode_utf8(col: Column) -> Column:
    return F.encode(col, "UTF-8")


def utf8_is_valid(col: Column) -> Column:
    """Whether binary ``col`` is well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(col.cast("string"))


def decode_utf8(col: Column) -> Column:
    """Binary to text; null when the bytes are not well-formed UTF-8."""
    return F.try_validate_utf8(col.cast("string"))
