"""Column expressions shared by the batch and streaming readers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on static and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest id the typed tables accept: ids are 32-bit integers.
MAX_ID = 2147483647
# Largest epoch second whose microsecond count still fits in 64 bits.
MAX_EPOCH_SECONDS = 9223372036854

_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_format(file_name: str | Column) -> Column:
    """'csv' or 'dat' by the file name's suffix, else null."""
    name = col_of(file_name)
    return (F.when(name.endswith("csv"), F.lit("csv"))
            .when(name.endswith("dat"), F.lit("dat")))


def strip_one_cr(text: str | Column) -> Column:
    """The text without one trailing carriage return (CRLF files)."""
    return F.regexp_replace(col_of(text), r"\r\z", "")


def is_valid_id(text: str | Column) -> Column:
    """True when the text is unsigned decimal digits with value 1 to 2^31-1."""
    t = col_of(text)
    value = t.try_cast("bigint")
    return (F.coalesce(t.rlike(_DIGITS), F.lit(False))
            & F.coalesce(value.between(1, MAX_ID), F.lit(False)))


def is_decimal(text: str | Column) -> Column:
    """True when the text is digits with an optional fraction."""
    return F.coalesce(col_of(text).rlike(_DECIMAL), F.lit(False))


def epoch_seconds(text: str | Column) -> Column:
    """Epoch seconds held as text, exact to the microsecond (decimal)."""
    return col_of(text).try_cast("decimal(38,6)")


def is_valid_epoch(text: str | Column) -> Column:
    """Digits with an optional fraction whose instant Spark can represent."""
    secs = epoch_seconds(text)
    return is_decimal(text) & F.coalesce(secs <= F.lit(MAX_EPOCH_SECONDS), F.lit(False))


def epoch_to_timestamp(text: str | Column) -> Column:
    """The UTC instant of epoch seconds given as text, to the microsecond.

    Text that is not a representable epoch gives null instead of an error.
    """
    return F.when(is_valid_epoch(text), F.timestamp_seconds(epoch_seconds(text)))


def split_genres(text: str | Column) -> Column:
    """Split a genre list on '|', keeping order, repeats, blanks and empty parts."""
    return F.split(col_of(text), r"\|", -1)


def decode_line(raw: str | Column, fmt: str | Column) -> Column:
    """Text of a raw line: ISO-8859-1 for 'dat' files, UTF-8 otherwise.

    Invalid UTF-8 sequences become U+FFFD; nothing is trimmed or normalised.
    """
    r = col_of(raw)
    return (F.when(col_of(fmt) == "dat", F.decode(r, "ISO-8859-1"))
            .otherwise(F.make_valid_utf8(r.cast("string"))))


def to_int_id(c: str | Column, what: str) -> Column:
    """Cast a 64-bit id to 32 bits, failing on ids that do not fit."""
    v = col_of(c)
    return (F.when(v.isNull() | v.between(-MAX_ID - 1, MAX_ID), v.cast("int"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{what} out of 32-bit range: "),
                                              v.cast("string")))).cast("int"))


def row_bytes(schema) -> Column:
    """An upper estimate of a row's size in bytes, for broadcast size checks."""
    from pyspark.sql import types as T

    def width(c: Column, dt) -> Column:
        if isinstance(dt, (T.StringType, T.BinaryType)):
            return F.coalesce(F.octet_length(c), F.lit(0)) + 16
        if isinstance(dt, T.ArrayType):
            inner = dt.elementType
            if isinstance(inner, (T.StringType, T.BinaryType)):
                return F.coalesce(F.aggregate(
                    c, F.lit(0).cast("long"),
                    lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)) + 16), F.lit(0)) + 16
            return F.coalesce(F.size(c), F.lit(0)) * F.lit(8) + 16
        return F.lit(8)

    total = F.lit(0).cast("long")
    for field in schema.fields:
        total = total + width(F.col(f"`{field.name}`"), field.dataType)
    return total
