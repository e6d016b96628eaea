"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional '.' fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Date spellings accepted in the catalog feed: ISO and the day-first dotted form.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DOTTED_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
DIGITS_PATTERN = r"^[0-9]+$"

NANOS_PER_DAY = 86_400_000_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col) -> Column:
    """Trim ASCII spaces only (tabs and other blanks are content)."""
    return F.btrim(_c(col), F.lit(" "))


def coerce_numeric(col) -> Column:
    """Text to double: a trimmed decimal number parses, anything else is null.

    Comma decimals ('3,0'), dashes, placeholders and empty text give null.
    """
    text = trim_spaces(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def coerce_integer(col) -> Column:
    """Text of decimal digits to bigint; anything else (or an overflow) is null."""
    text = _c(col)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))


def coerce_date(col) -> Column:
    """Text as a date, written YYYY-MM-DD or DD.MM.YYYY; impossible dates are null."""
    text = _c(col)
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(DOTTED_DATE_PATTERN), F.try_to_date(text, "dd.MM.yyyy"))
    )


def coerce_timestamp(col) -> Column:
    """As :func:`coerce_date`, at midnight, without a time zone."""
    return coerce_date(col).cast("timestamp_ntz")


def plain_text(col) -> Column:
    """An integer written as plain decimal digits, for joins against text keys."""
    return _c(col).cast("string")


def clip(col, lower: float | None = None, upper: float | None = None) -> Column:
    """Bound a value; a null stays null (unlike greatest/least with a literal)."""
    c = _c(col)
    out = c
    if upper is not None:
        out = F.when(c > F.lit(upper), F.lit(float(upper))).otherwise(out)
    if lower is not None:
        out = F.when(c < F.lit(lower), F.lit(float(lower))).otherwise(out)
    return out


def log_price(col, floor: float = 1e-6) -> Column:
    """ln(1 + max(value, floor)); null stays null."""
    return F.log1p(clip(col, lower=floor))


def epoch_nanos(date_col) -> Column:
    """Nanoseconds from 1970-01-01 to the date's midnight, independent of time zone."""
    return F.unix_date(_c(date_col)).cast("long") * F.lit(NANOS_PER_DAY)


def calendar_parts(date_col) -> dict[str, Column]:
    """Day of month, weekday (Monday 0), ISO week, month and year of a date."""
    d = _c(date_col)
    return {
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d),
        "week_of_year": F.weekofyear(d),
        "year": F.year(d),
    }


def block_month(block_col) -> Column:
    """Calendar month (1-12) of a month block counted from January of the base year."""
    return (F.pmod(_c(block_col), F.lit(12)) + 1).cast("int")


def block_year(block_col, base_year: int = 2018) -> Column:
    """Calendar year of a month block, with floor division."""
    return (F.floor(_c(block_col) / F.lit(12)) + F.lit(base_year)).cast("int")


def block_of(year_col, month_col, base_year: int = 2018) -> Column:
    """Month block of a calendar year and month."""
    return ((_c(year_col) - F.lit(base_year)) * 12 + _c(month_col) - 1).cast("int")


def block_start(block_col, base_year: int = 2018) -> Column:
    """First day of a month block."""
    return F.make_date(block_year(block_col, base_year), block_month(block_col), F.lit(1))


def delay_days(date_col, loaded_col) -> Column:
    """Whole days from the start of a sale date to the moment the row landed, rounded down."""
    # The time of day only adds a fraction of a day, so the floor equals the
    # difference of calendar days; no time zone enters the computation.
    return F.datediff(_c(loaded_col).cast("date"), _c(date_col))
