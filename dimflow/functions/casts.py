"""Column expressions that turn staged text into typed values.

Every parser returns NULL for text it does not accept; whether a NULL from
present text rejects a batch ("strict") or is simply kept ("lenient") is a
property of the entity field, decided in :mod:`dimflow.operators.validate`.
All functions build JVM-side expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted by the parsers below; \z, unlike $, does not pass over a final line break.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SPACE_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
T_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SPACE_DATETIME_NANOS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
EITHER_DATETIME_MICROS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
ISO_DATETIME_TEXT = (
    r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*\z"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _gate(text: Column, pattern: str, parsed: Column) -> Column:
    return F.when(text.rlike(pattern), parsed)


def to_id(c: Column | str) -> Column:
    """Whole number from decimal text: spaces ignored, fraction rounded half
    up, NULL for other text or a value outside 64 bits."""
    text = _c(c)
    return _gate(text, NUMBER_TEXT,
                 F.trim(text).try_cast("decimal(38,0)").try_cast("bigint"))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal from plain number text (sign and fraction optional), rounded
    half up to ``scale``; NULL for other text or on overflow."""
    text = _c(c)
    return _gate(text, NUMBER_TEXT,
                 F.trim(text).try_cast(f"decimal({precision},{scale})"))


def to_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` naming a real calendar date, else NULL."""
    text = _c(c)
    return _gate(text, DATE_TEXT, text.try_cast("date"))


def ts_space(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp, else NULL."""
    text = _c(c)
    return _gate(text, SPACE_DATETIME_TEXT, text.try_cast("timestamp"))


def ts_space_ntz(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a wall-clock timestamp, else NULL."""
    text = _c(c)
    return _gate(text, SPACE_DATETIME_TEXT, text.try_cast("timestamp_ntz"))


def ts_t(c: Column | str) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss`` as a timestamp, else NULL."""
    text = _c(c)
    return _gate(text, T_DATETIME_TEXT, text.try_cast("timestamp"))


def ts_space_nanos(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to nine
    digits, kept to the microsecond; else NULL."""
    text = _c(c)
    return _gate(text, SPACE_DATETIME_NANOS_TEXT, text.try_cast("timestamp"))


def ts_either_micros(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd'T'HH:mm:ss``, each with an
    optional fraction of up to six digits; else NULL."""
    text = _c(c)
    return _gate(text, EITHER_DATETIME_MICROS_TEXT, text.try_cast("timestamp"))


def ts_iso_ntz(c: Column | str) -> Column:
    """ISO-like date-time with a space or ``T``; a trailing offset is
    dropped and the local wall-clock time kept."""
    text = _c(c)
    return _gate(text, ISO_DATETIME_TEXT, text.try_cast("timestamp_ntz"))


def parse_bool_word(c: Column | str) -> Column:
    """``true``/``false`` in any case, untrimmed; anything else is NULL."""
    low = F.lower(_c(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def trim_spaces(c: Column | str) -> Column:
    """Drop leading and trailing space characters only (tabs are kept)."""
    return F.trim(_c(c))


def keep(c: Column | str) -> Column:
    """Text kept exactly as staged."""
    return _c(c)
