"""Time-text helpers: day partitions, date checks, strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_partition(time_text) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(_col(time_text), " ", 1)


def cut_fraction(time_text) -> Column:
    """Text before the first ',' (drops ``,mmm`` milliseconds)."""
    return F.substring_index(_col(time_text), ",", 1)


def parse_time(time_text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; null when it is not one."""
    t = _col(time_text)
    return F.when(t.rlike(DATETIME_RE), t.try_cast("timestamp_ntz"))


# Other ways to write a date or a time of day, and the same as y-M-d or H:m:s.
TIME_FORMS = [
    (r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ", "$1-$2-$3 "),
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ", "$3-$2-$1 "),
    (r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日 ", "$1-$2-$3 "),
    (r" ([0-9]{1,2})时([0-9]{1,2})分([0-9]{1,2})秒\z", " $1:$2:$3"),
]


def parse_any_time(time_text) -> Column:
    """A real date and time in any of the logs' forms as timestamp_ntz, else null.

    Dates: y-M-d, y/M/d, d/M/y or y年M月d日; times: H:m:s or H时m分s秒.
    """
    text = t = _col(time_text)
    for form, iso in TIME_FORMS:
        t = F.regexp_replace(t, form, iso)
    t = F.when(text.rlike("[/年时]"), t).otherwise(text)
    whole = t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9]\z")
    return F.when(whole, t.try_cast("timestamp_ntz"))
