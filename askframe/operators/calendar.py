"""Build the date dimension of a star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    dayofweek,
    explode,
    last_day,
    quarter,
    sequence,
    year,
)

from askframe.functions.dates import calendar_week, date_key


def build_calendar(
    df: DataFrame,
    date_col: Column,
    weekend_days: Sequence[str],
    holidays: Sequence[tuple[int, int]],
) -> DataFrame:
    """Return one row for every date from the earliest to the latest ``date_col`` value in ``df``.

    ``weekend_days`` lists English day names, and ``holidays`` lists the (month, day) of each annual holiday.
    """
    date_range = df.agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    date = col("full_date")
    return date_range.select(
        explode(sequence("first", "last")).alias("full_date")
    ).select(
        date_key(date).alias("date_key"),
        date,
        year(date).alias("year"),
        quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        date_format(date, "MMMM").alias("month_name"),
        last_day(date).alias("month_end"),
        dayofweek(date).alias("day_of_week"),
        calendar_week(date).alias("week_of_year"),
        date_format(date, "EEEE").isin(list(weekend_days)).alias("is_weekend"),
        date_format(date, "M/d")
        .isin([f"{month}/{day}" for month, day in holidays])
        .alias("is_holiday"),
    )
