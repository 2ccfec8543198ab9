"""Calendar arithmetic on partition keys, as column expressions over whole tables.

Day keys are `yyyyMMdd`, month keys `yyyyMM`; integer and string columns are both accepted. Keys of
the wrong length, and dates that do not exist, fail the job rather than turning into NULL.
Positive offsets move forward in time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(key: Column) -> Column:
    return key.cast("string")


def _require_length(text: Column, lengths: tuple[int, ...], what: str) -> Column:
    ok = F.length(text).isin(*lengths)
    return F.when(text.isNull() | ok, text).otherwise(
        F.raise_error(F.concat(F.lit(f"not a {what} key: "), text))
    )


def day_key_to_date(key: Column) -> Column:
    """Parse a `yyyyMMdd` key; a malformed key or impossible date fails the job."""
    text = _require_length(_text(key), (8,), "yyyyMMdd")
    return F.to_date(text, "yyyyMMdd")


def month_key_to_date(key: Column) -> Column:
    """First day of the month named by the first six characters of a key."""
    text = _text(key)
    six = _require_length(F.substring(text, 1, 6), (6,), "yyyyMM")
    return F.to_date(six, "yyyyMM")


def shift_days(key: Column, n: int | Column, fmt: str = "yyyyMMdd") -> Column:
    """The day key moved by `n` days, formatted with the Spark pattern `fmt`."""
    return F.date_format(F.date_add(day_key_to_date(key), n), fmt)


def shift_months_date(key: Column, n: int | Column) -> Column:
    """First day of the key's month moved by `n` months."""
    return F.add_months(month_key_to_date(key), n)


def shift_months(key: Column, n: int | Column) -> Column:
    """The key's month (its first six characters) moved by `n` months, as a `yyyyMM` bigint."""
    return F.date_format(shift_months_date(key, n), "yyyyMM").cast("bigint")


def month_end_date(key: Column) -> Column:
    """Last calendar day of a `yyyyMM` month, as a date."""
    text = _require_length(_text(key), (6,), "yyyyMM")
    return F.last_day(F.to_date(text, "yyyyMM"))


def month_end(key: Column, fmt: str = "yyyyMMdd") -> Column:
    """Last calendar day of a `yyyyMM` month, formatted."""
    return F.date_format(month_end_date(key), fmt)


def last_weekday_of_month(key: Column, weekday: int = 0, fmt: str = "yyyyMMdd") -> Column:
    """Latest date of the month falling on `weekday`: 0 or 7 is Sunday, 1 Monday, ..., 6 Saturday."""
    if not 0 <= weekday <= 7:
        raise ValueError(f"weekday must be in 0..7, got {weekday}")
    end = month_end_date(key)
    # dayofweek is 1 for Sunday through 7 for Saturday.
    back = F.pmod(F.dayofweek(end) - 1 - F.lit(weekday % 7), F.lit(7))
    return F.date_format(F.date_sub(end, back), fmt)


def period_end(key: Column, fmt: str = "yyyyMMdd") -> Column:
    """Month end of a six-character month key or an eight-character day key, chosen by length."""
    text = _require_length(_text(key), (6, 8), "yyyyMM or yyyyMMdd")
    parsed = F.when(F.length(text) == 6, F.to_date(text, "yyyyMM")).otherwise(
        F.to_date(text, "yyyyMMdd")
    )
    return F.date_format(F.last_day(parsed), fmt)


def days_in_month(key: Column) -> Column:
    """Number of days in a `yyyyMM` month."""
    return F.dayofmonth(month_end_date(key))


def month_range(start: Column, length: int | Column) -> Column:
    """Array of the `length + 1` months `start + 0 .. start + length`, inclusive, as `yyyyMM` bigints."""
    first = month_key_to_date(start)
    n = length if isinstance(length, Column) else F.lit(length)
    return F.transform(
        F.sequence(F.lit(0), n),
        lambda k: F.date_format(F.add_months(first, k), "yyyyMM").cast("bigint"),
    )


def comparison_months_col(base: Column, start: Column | int, length: int | Column) -> Column:
    """Months of the inclusive range `start .. start + length` that fall strictly after `base`."""
    start_col = start if isinstance(start, Column) else F.lit(str(start))
    return F.filter(month_range(start_col, length), lambda m: m > base.cast("bigint"))


def add_months_to_key(month: int, n: int) -> int:
    """Parameter arithmetic for the planner: a `yyyyMM` integer moved by `n` months."""
    y, m = divmod(int(str(month)[:6]), 100)
    if not 1 <= m <= 12:
        raise ValueError(f"not a yyyyMM month: {month}")
    total = y * 12 + (m - 1) + n
    return (total // 12) * 100 + total % 12 + 1


def comparison_months(base: int, start: int = 202304, length: int = 24) -> list[int]:
    """Parameter list: months `start + 0..length` inclusive that are later than `base`."""
    return [m for m in (add_months_to_key(start, k) for k in range(length + 1)) if m > int(base)]
