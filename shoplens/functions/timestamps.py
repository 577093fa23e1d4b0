"""Day-first order times: ``dd-MM-yyyy H:mm`` text as written by the order export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year hour:minute, one or two digits per field and a four-digit year.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2})\z"
# The normalized text form 'yyyy-MM-dd HH:mm:ss'.
ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def parse_day_first(col: Column) -> Column:
    """Day-first text (runs of white space count as one space) to a timestamp_ntz, null if it
    is not a real calendar moment.

    Text of another shape is never taken apart, and the parts are cut out without patterns."""
    before_minute = F.substring_index(col, ":", 1)
    moment = F.try_make_timestamp_ntz(
        years=F.substring(F.substring_index(col, "-", -1), 1, 4).try_cast("int"),
        months=F.substring_index(F.substring_index(col, "-", 2), "-", -1).try_cast("int"),
        days=F.substring_index(col, "-", 1).try_cast("int"),
        hours=F.substring(before_minute, -2, 2).try_cast("int"),  # may start with white space
        mins=F.substring_index(col, ":", -1).try_cast("int"), secs=F.lit(0))
    return F.when(col.rlike(DAY_FIRST_PATTERN), moment)


def read_iso_timestamp(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to a timestamp_ntz, null when it is not a real moment. The
    fields sit at fixed positions, so plain substrings pick them out."""

    def field(start: int, length: int) -> Column:
        return F.substring(col, start, length).try_cast("int")

    moment = F.try_make_timestamp_ntz(years=field(1, 4), months=field(6, 2), days=field(9, 2),
                                      hours=field(12, 2), mins=field(15, 2), secs=field(18, 2))
    return F.when(col.rlike(ISO_PATTERN), moment)


def normalize_timestamp(col: Column) -> Column:
    """Day-first text rewritten as 'yyyy-MM-dd HH:mm:ss'; unreadable text is kept unchanged."""
    return F.coalesce(F.date_format(parse_day_first(col), "yyyy-MM-dd HH:mm:ss"), col)


def order_ts(col: Column) -> Column:
    """The moment of a raw order time: the normalized text read as 'yyyy-MM-dd HH:mm:ss'.

    When the text is day-first the normalized form is exactly that moment; otherwise the text
    is kept as it is and read as 'yyyy-MM-dd HH:mm:ss' directly."""
    return F.coalesce(parse_day_first(col), read_iso_timestamp(col))
