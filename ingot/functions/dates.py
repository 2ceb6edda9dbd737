"""Calendar expressions used by the date dimension and the monthly marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """A date as a yyyyMMdd integer (20240131)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(d: Column) -> Column:
    """The first day of the date's month as a yyyyMMdd integer (20240101)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + 1).cast("int")



def year_before(month_id: Column) -> Column:
    """The same month one year earlier, for a yyyyMMdd key."""
    return (month_id - 10000).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """All attributes of one calendar day, in dimension order."""
    dow = F.dayofweek(d)  # Sunday = 1, Saturday = 7
    return [
        date_key(d).alias("date_id"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofmonth(d).alias("day"),
        dow.isin(1, 7).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_first_day_of_month"),
        (d == F.last_day(d)).alias("is_last_day_of_month"),
    ]
