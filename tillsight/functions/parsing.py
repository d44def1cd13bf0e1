"""Column expressions that read the tills' text fields.

All of them are built-in Spark expressions, so they compile into whole-stage
code and never leave the JVM.  None of them raises on bad input: a value that
does not parse becomes null, and the caller decides whether to quarantine it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional leading minus, digits, optionally a point
# followed by more digits.  Thousands separators are not accepted.
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Day-first dates with a one- or two-digit day and month and a four- or
# two-digit year; two-digit years mean 20yy.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"

# ISO calendar dates.
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

# Clock times H:mm or H:mm:ss.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_price_text(c) -> Column:
    """Remove every dollar sign, then surrounding white space."""
    no_dollar = F.replace(_col(c), F.lit("$"), F.lit(""))
    return F.regexp_replace(no_dollar, r"^\s+|\s+$", "")


def parse_price(c) -> Column:
    """Dollar amount of a price text such as ``$12.50``, or null."""
    text = strip_price_text(c)
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))


def parse_day_first_date(c) -> Column:
    """Calendar date of a day-first or ISO date text, or null.

    The text is rewritten to ``yyyy-MM-dd`` and read with Spark's strict
    parser, which rejects days that do not exist such as 31 February.
    """
    text = _col(c)
    year = F.regexp_extract(text, DAY_FIRST_PATTERN, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    from_day_first = F.concat_ws(
        "-",
        full_year,
        F.lpad(F.regexp_extract(text, DAY_FIRST_PATTERN, 2), 2, "0"),
        F.lpad(F.regexp_extract(text, DAY_FIRST_PATTERN, 1), 2, "0"),
    )
    iso_text = (
        F.when(text.rlike(DAY_FIRST_PATTERN), from_day_first)
        .when(text.rlike(ISO_DATE_PATTERN), text)
    )
    return F.try_to_date(iso_text, "yyyy-MM-dd")


def clock_hour(c) -> Column:
    """Hour 0-23 of an ``H:mm`` or ``H:mm:ss`` clock text, or null."""
    text = _col(c)
    hour = F.regexp_extract(text, CLOCK_PATTERN, 1)
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2)
    second = F.regexp_extract(text, CLOCK_PATTERN, 4)
    valid = (
        text.rlike(CLOCK_PATTERN)
        & (hour.try_cast("int") <= 23)
        & (minute.try_cast("int") <= 59)
        & (F.coalesce(second.try_cast("int"), F.lit(0)) <= 59)
    )
    return F.when(valid, hour.try_cast("int"))


def clock_seconds(c) -> Column:
    """Seconds since midnight of a clock text, or null."""
    text = _col(c)
    hour = clock_hour(text)
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("int")
    second = F.coalesce(F.regexp_extract(text, CLOCK_PATTERN, 4).try_cast("int"), F.lit(0))
    return hour * 3600 + minute * 60 + second


def day_shift(time_col) -> Column:
    """Part of day of a clock time: Morning 0-11, Afternoon 12-17, else Evening.

    A null or unreadable time is Evening, as in the business question.
    """
    hour = clock_hour(time_col)
    return (
        F.when(hour < 12, F.lit("Morning"))
        .when(hour < 18, F.lit("Afternoon"))
        .otherwise(F.lit("Evening"))
    )


def delay_micros(received_at, date_col="date", time_col="time") -> Column:
    """Microseconds from the sale moment (sale date plus till time, read as
    UTC; an unreadable time counts as midnight) to the arrival time."""
    # Counted in days, the date means the same in every session time zone.
    seconds = F.unix_date(_col(date_col)).cast("bigint") * 86_400 + F.coalesce(clock_seconds(time_col), F.lit(0))
    return F.unix_micros(_col(received_at)) - seconds * 1_000_000
