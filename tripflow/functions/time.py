"""Departure time parsing and the calendar keys derived from it.

All times are zoneless (``timestamp_ntz``). Nothing here goes through the
session time zone: the hour bucket is cut from the timestamp's text form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.text import col, na_to_null

# Accepted departure text: optional spaces, a date, optionally a space or 'T'
# and a time with up to six fraction digits, optional spaces.
DEPARTURE_PATTERN = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)? *\z"


def parse_departure(text: Column | str) -> Column:
    """Zoneless timestamp of departure text that already went through the NA rule.

    Text that matches the accepted shape is cast; the cast rejects impossible
    dates and times (2024-02-30, 24:00:00). Day-first forms such as
    ``28/05/2024 10:00`` never match.
    """
    t = col(text)
    canonical = F.translate(F.trim(t), "T", " ")
    return F.when(t.rlike(DEPARTURE_PATTERN), canonical.try_cast("timestamp_ntz"))


def departure_time(text: Column | str) -> Column:
    """Zoneless timestamp of raw departure text: NA rule, then ``parse_departure``."""
    return parse_departure(na_to_null(text))


def departure_invalid(text: Column | str) -> Column:
    """True when the departure text is present (after the NA rule) but does not parse."""
    t = na_to_null(text)
    return t.isNotNull() & parse_departure(t).isNull()


def hour_bucket_text(ts: Column | str) -> Column:
    """'YYYY-MM-DD HH:00:00' of a zoneless timestamp; NULL stays NULL."""
    return F.concat(F.substring(col(ts).cast("string"), 1, 13), F.lit(":00:00"))


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week number (1 to 53) of the timestamp's date."""
    return F.weekofyear(col(ts)).cast("int")


def calendar_year(ts: Column | str) -> Column:
    """Calendar year of the timestamp, paired with the ISO week on purpose.

    2024-12-30 thus falls in week 1 of 2024, not of 2025.
    """
    return F.year(col(ts)).cast("int")
