"""Calendar expressions: week labels, weekday names and month ends."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first; index 0 is Monday as in Spark's weekday().
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Short names accepted for the last day of a week.
_WEEK_END_INDEX = {"Mon": 0, "Tue": 1, "Wed": 2, "Thu": 3, "Fri": 4, "Sat": 5, "Sun": 6}


def week_label(date_col, week_end: str = "Sun") -> Column:
    """Label each date with the last day of its week.

    With the default, weeks run Monday to Sunday and carry the Sunday's date,
    so 2023-01-01 (a Sunday) is its own label and 2023-01-02 belongs to
    2023-01-08.  ``week_end='Mon'`` labels Tuesday-to-Monday weeks.
    """
    end = _WEEK_END_INDEX[week_end]
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_add(d, F.pmod(F.lit(end) - F.weekday(d), F.lit(7)))


def weekday_name(date_col) -> Column:
    """Full English weekday name of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(d, "EEEE")
