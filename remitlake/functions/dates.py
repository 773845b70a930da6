"""Date expressions: calendar attributes, ages and age buckets.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels of the star schema: unknown id/number, unknown text, unknown date.
UNKNOWN_ID = -1
UNKNOWN_TEXT = "N/A"
UNKNOWN_DATE = dt.date(1900, 1, 1)

# The calendar spans these days, both ends included.
CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Age buckets: decades up to 60-69, then 70+.
DECADE_BUCKETS = ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69"]
# Life stages: (lowest age, label, name); ages below 18 (negatives too) are children.
LIFE_STAGES = [
    (None, "<18", "Children"),
    (18, "18-24", "Young Adults"),
    (25, "25-34", "Early Career"),
    (35, "35-44", "Mid Career / Young Families"),
    (45, "45-54", "Established"),
    (55, "55-64", "Pre-Retirement"),
    (65, "65+", "Retirement / Seniors"),
]


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def calendar_date_key(d: Column, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """The calendar key of a date: the date itself inside the calendar, else the unknown date."""
    return F.when(d.between(F.lit(start), F.lit(end)), d).otherwise(F.lit(UNKNOWN_DATE))


def calendar_columns(d: Column) -> list[Column]:
    """The 23 attributes of a calendar day, in table order, for date column ``d``."""
    mon = F.date_format(d, "MMM")
    year = F.year(d).cast("string")
    quarter = F.quarter(d)
    start_q = F.trunc(d, "quarter")
    start_y = F.trunc(d, "year")
    return [
        d.alias("date_id"),
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_number"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_abbr"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        mon.alias("month_name_abbr"),
        quarter.alias("quarter_number"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.trunc(d, "month").alias("start_of_month"),
        F.last_day(d).alias("end_of_month"),
        start_q.alias("start_of_quarter"),
        F.date_sub(F.add_months(start_q, 3), 1).alias("end_of_quarter"),
        start_y.alias("start_of_year"),
        F.date_sub(F.add_months(start_y, 12), 1).alias("end_of_year"),
        F.date_format(d, "yyyyMM").alias("yyyymm"),
        F.date_format(d, "yyyyMMdd").alias("yyyymmdd"),
        # ISO week-numbering year, as the source calendar defines it.
        F.extract(F.lit("YEAROFWEEK"), d).cast("int").alias("year_number"),
        F.date_format(d, "yyyy").alias("year_only"),
        F.concat(year, F.lit("-Q"), quarter.cast("string")).alias("year_quarter"),
        F.concat(year, F.lit("-Q"), quarter.cast("string"), F.lit("-"), mon).alias("year_quarter_month"),
        F.concat(year, F.lit("-"), mon).alias("year_month"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    ]


def age_in_years(birth: Column, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``: the year difference, minus one
    when the as-of (month, day) precedes the birthday's."""
    y = F.lit(as_of.year) - F.year(birth)
    before = (F.lit(as_of.month) < F.month(birth)) | (
        (F.lit(as_of.month) == F.month(birth)) & (F.lit(as_of.day) < F.dayofmonth(birth)))
    return (y - F.when(before, 1).otherwise(0)).cast("int")


def decade_bucket(age: Column) -> Column:
    expr = F.when(age >= 70, "70+")
    for i, label in enumerate(DECADE_BUCKETS):
        expr = expr.when(age.between(10 * i, 10 * i + 9), label)
    return expr.otherwise(UNKNOWN_TEXT)


def _life_stage(age: Column, pick: int) -> Column:
    expr = F.when(age < 18, LIFE_STAGES[0][pick])
    bounds = [s[0] for s in LIFE_STAGES[1:]] + [None]
    for (low, label, name), high in zip(LIFE_STAGES[1:], bounds[1:]):
        value = label if pick == 1 else name
        cond = age >= low if high is None else age.between(low, high - 1)
        expr = expr.when(cond, value)
    return expr.otherwise(UNKNOWN_TEXT)


def life_stage_bucket(age: Column) -> Column:
    return _life_stage(age, 1)


def life_stage_name(age: Column) -> Column:
    return _life_stage(age, 2)
