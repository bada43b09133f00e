"""Time functions: calendar dates, ages, epoch text and the day part.

Calendar dates and text times follow the session time zone, which every job pins to UTC
(``txnlake.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlake.functions.bucketing import range_bucket

# Age bands of silver: below 18, 18-29, 30-49, 50-64, anything else (NULL included) 65+.
AGE_BAND_EDGES = [None, 18, 30, 50, 65]
AGE_BAND_LABELS = ["Menor de 18", "18-29", "30-49", "50-64"]
AGE_BAND_DEFAULT = "65+"

# Day parts of the scoring path by hour: 0-5, 6-11, 12-17, anything else (NULL included).
DAY_PART_EDGES = [0, 6, 12, 18]
DAY_PART_LABELS = ["Madrugada", "Manhã", "Tarde"]
DAY_PART_DEFAULT = "Noite"


def utc_date(ts: Column) -> Column:
    """The calendar date of a timestamp in the session time zone (UTC in every job)."""
    return F.to_date(ts)


def age_years(ts: Column, dob: Column) -> Column:
    """Age at the transaction: days since birth over 365, truncated toward zero.

    Years are 365 days long, so the age ticks over a few days early; a birth date after
    the transaction gives 0 or a negative age.  NULL when either input is NULL.
    """
    return (F.datediff(utc_date(ts), dob) / F.lit(365)).cast("int")


def age_band(age: Column, null_label: str | None = None) -> Column:
    """Silver's age band label for an age in years.

    An unknown age falls through to the last band, as silver has it, unless
    ``null_label`` names a band of its own.
    """
    return range_bucket(age, AGE_BAND_EDGES, AGE_BAND_LABELS, AGE_BAND_DEFAULT, null_label=null_label)


def epoch_to_text(epoch: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.from_unixtime(epoch, "yyyy-MM-dd HH:mm:ss")


def epoch_hour(epoch: Column) -> Column:
    """Hour 0-23 of epoch seconds, without a round trip through text."""
    return F.hour(F.timestamp_seconds(epoch)).cast("int")


def day_part(hour: Column) -> Column:
    """The scoring path's day part for an hour; a NULL hour is ``Noite``."""
    return range_bucket(hour, DAY_PART_EDGES, DAY_PART_LABELS, DAY_PART_DEFAULT)


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
