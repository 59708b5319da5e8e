"""Date parsing and calendar keys.

Parsing extracts the fields with a regex and builds the value with
``try_make_timestamp_ntz``: no session time zone is involved and impossible
dates (2023-02-30) become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legajo import profile
from legajo.functions.text import once, unicode_trim

# ISO date, optionally followed by a time of day (space or T separated).
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"
# The same without years before 1000 and without leap seconds, which a cast refuses.
USUAL_DATETIME = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-5][0-9])?\z"
BARE_YEAR = r"^(\d+)(?:\.0)?$"


def parse_iso_timestamp(c: Column, trimmed: bool = False) -> Column:
    """Timestamp (without zone) of an ISO date or date-time; else null.

    The usual shape is cast. In others the fields sit at fixed offsets once the
    shape is checked, so they are cut with ``substring`` after a single regex test.
    """
    s = c if trimmed else unicode_trim(c)

    def field(pos: int, size: int) -> Column:
        return F.substring(s, pos, size).try_cast("int")

    has_time = F.length(s) > 10
    zero = F.lit(0)
    ts = F.try_make_timestamp_ntz(
        field(1, 4), field(6, 2), field(9, 2),
        F.when(has_time, field(12, 2)).otherwise(zero),
        F.when(has_time, field(15, 2)).otherwise(zero),
        F.when(has_time, field(18, 2)).otherwise(zero).cast("decimal(16,6)"),
    )
    return F.when(s.rlike(USUAL_DATETIME), s.try_cast("timestamp_ntz")).when(s.rlike(ISO_DATETIME), ts)


def bare_year(s: Column, years: tuple[int, int] = profile.BARE_YEAR_RANGE) -> Column:
    """The year of a trimmed integer cell (``2018`` or ``2018.0``) inside ``years``, else null."""
    # a cell of another shape gives an empty text; a failed cast would cost far more than this test
    number = once(F.regexp_extract(s, BARE_YEAR, 1), lambda digits: F.when(digits != "", digits.try_cast("long")))
    in_range = once(number, lambda year: F.when((year >= years[0]) & (year <= years[1]), year))
    return F.when(~F.contains(s, F.lit("-")), in_range)  # most cells hold a whole date


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")


def month_label_of(year: Column, month: Column) -> Column:
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))


def month_start_ts(year: Column, month: Column) -> Column:
    """First day of a month at midnight, as a timestamp without zone."""
    return F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), F.lit(1),
                                    F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down and counting time of day."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
