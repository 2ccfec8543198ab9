"""Column functions for packed feature strings: values joined by `_`, slot `i` is feature `num{i}`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A slot is a number when, trimmed of spaces, it is an optional sign, digits, an optional point with
# an optional fraction, and an optional exponent. Anything else (junk, `NaN`, `1,000`, `.`,
# full-width digits) reads as NULL.
SLOT_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

INT_MIN, INT_MAX = -2147483648, 2147483647


def split_slots(features: Column) -> Column:
    """Split on every `_`, keeping leading, trailing and repeated empty slots; NULL stays NULL."""
    return F.split(features, "_", -1)


def slot_count(features: Column) -> Column:
    """Number of `_`-separated slots, or NULL for NULL features."""
    return F.when(features.isNotNull(), F.size(split_slots(features)))


def slot_to_double(slot: Column) -> Column:
    """A slot read as a decimal number, untruncated; NULL for junk, a missing slot or a number beyond double range."""
    trimmed = F.trim(slot, F.lit(" "))
    value = trimmed.try_cast("double")
    return F.when(trimmed.rlike(SLOT_NUMBER) & (F.abs(value) < float("inf")), value)


def slot_to_int(slot: Column) -> Column:
    """A slot truncated toward zero to a 32-bit integer; junk and out-of-range values are NULL."""
    d = slot_to_double(slot)
    return F.when((d > INT_MIN - 1.0) & (d < INT_MAX + 1.0), d.cast("int"))


def padded_slots(features: Column, width: Column | int) -> Column:
    """Exactly `width` raw slots: short rows padded with NULL, extra slots cut, NULL features all NULL."""
    width_col = width if isinstance(width, Column) else F.lit(width)
    slots = F.coalesce(split_slots(features), F.array().cast("array<string>"))
    filler = F.array_repeat(F.lit(None).cast("string"), width_col)
    return F.slice(F.concat(slots, filler), 1, width_col)


def slot_values(features: Column, width: Column | int, as_double: bool = False) -> Column:
    """Exactly `width` parsed values per row as an array (see `padded_slots`)."""
    parse = slot_to_double if as_double else slot_to_int
    return F.transform(padded_slots(features, width), parse)


def feature_name(index: Column) -> Column:
    """`num{i}` for a 0-based slot index."""
    return F.concat(F.lit("num"), index.cast("string"))
