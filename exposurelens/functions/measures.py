"""Shared row filters and measures of the risk reports.

All are plain Column expressions, so they stay inside whole-stage code
generation and the time cut-offs fold to literals that Parquet can use for
row-group skipping.

Terms used throughout:

* *live*: status exactly ``open`` or ``observed``.
* *active*: live and ``last_seen`` within 30 days before ``as_of`` (no upper bound).
* *new*: event action exactly ``exposure_opened`` and time within N days of ``as_of``.
* *timed*: both seen times present and ``last_seen >= first_seen``.
* bands by severity: critical >= 90, high 70-89, medium 40-69, low < 40.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF = datetime(2025, 10, 1, tzinfo=timezone.utc)
LIVE_STATUSES = ("open", "observed")
CLOSED_STATUSES = ("resolved", "suppressed")
OPENED = "exposure_opened"
RESOLVED = "exposure_resolved"
SUPPRESSED = "exposure_suppressed"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ts_lit(moment: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    text = moment.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return F.lit(text).cast("timestamp")


def days_before(as_of: datetime, days: int) -> Column:
    return ts_lit(as_of - timedelta(days=days))


def for_office(df: DataFrame, office_id: str | None) -> DataFrame:
    """Restrict to one office when asked; the predicate reaches the Parquet scan."""
    return df if office_id is None else df.where(F.col("office_id") == F.lit(office_id))


def is_live() -> Column:
    return F.col("status").isin(*LIVE_STATUSES)


def live(current: DataFrame) -> DataFrame:
    return current.where(is_live())


def active(current: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    return current.where(is_live() & (F.col("last_seen") >= days_before(as_of, 30)))


def events_since(events: DataFrame, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    """Events of the last ``days`` days before ``as_of`` (no upper bound).

    Where the log carries its ``event_date`` folder partition, the implied
    date bound is added too, so only the folders of those days are read.
    """
    cut = days_before(as_of, days)
    rows = events.where(F.col("timestamp") >= cut)
    if "event_date" in events.columns:
        rows = rows.where(F.col("event_date") >= F.lit((as_of - timedelta(days=days + 1)).date()))
    return rows


def new_events(events: DataFrame, as_of: datetime = AS_OF, days: int = 30) -> DataFrame:
    return events_since(events, as_of, days).where(F.col("event_action") == OPENED)


def timed(current: DataFrame) -> DataFrame:
    return current.where(F.col("first_seen").isNotNull() & F.col("last_seen").isNotNull()
                         & (F.col("last_seen") >= F.col("first_seen")))


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def dwell_hours() -> Column:
    return micros_between(F.col("first_seen"), F.col("last_seen")) / F.lit(float(MICROS_PER_HOUR))


def dwell_days() -> Column:
    return micros_between(F.col("first_seen"), F.col("last_seen")) / F.lit(float(MICROS_PER_DAY))


def age_days(as_of: datetime = AS_OF) -> Column:
    return micros_between(F.col("first_seen"), ts_lit(as_of)) / F.lit(float(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_week_start(ts: Column) -> Column:
    """Monday 00:00 UTC of the week holding the instant (1970-01-01 was a Thursday)."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    monday = day - F.pmod(day + F.lit(3), F.lit(7))
    return F.timestamp_micros(monday * F.lit(MICROS_PER_DAY))


def sev() -> Column:
    return F.col("severity")


def critical_count() -> Column:
    return F.count_if(sev() >= 90)


def high_count() -> Column:
    return F.count_if((sev() >= 70) & (sev() < 90))


def medium_count() -> Column:
    return F.count_if((sev() >= 40) & (sev() < 70))


def low_count() -> Column:
    return F.count_if(sev() < 40)


def band_label(with_ranges: bool = True) -> Column:
    labels = (("Critical (90-100)", "High (70-89)", "Medium (40-69)", "Low (0-39)")
              if with_ranges else ("Critical", "High", "Medium", "Low"))
    return (F.when(sev() >= 90, labels[0]).when(sev() >= 70, labels[1])
            .when(sev() >= 40, labels[2]).otherwise(labels[3]))


def distinct_list(col: str) -> Column:
    """Distinct non-null values, sorted, joined with ', '; NULL when there are none."""
    values = F.array_sort(F.collect_set(F.col(col)))
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """Percentage to two places, rounded half away from zero; NULL for a zero divisor."""
    return F.round(F.try_divide(numerator.cast("double") * F.lit(100.0),
                                denominator.cast("double")), 2)


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two global aggregates, each exactly one row, as one row.

    A global aggregate always yields one row, so broadcasting ``right`` moves
    one row and the equi-join on a constant key pairs exactly two rows.
    """
    key = "__one_row"
    return (left.withColumn(key, F.lit(1))
            .join(F.broadcast(right.withColumn(key, F.lit(1))), key).drop(key))
