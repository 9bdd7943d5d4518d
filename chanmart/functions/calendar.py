"""Time parts and calendar attributes of timestamps and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(d: Column) -> Column:
    """Weekday numbered 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(d) - 1).cast("int")


def time_parts(ts: Column) -> list[Column]:
    """Calendar date and year, month, day, hour and weekday of a timestamp; NULL when undated."""
    return [
        F.to_date(ts).alias("message_date"),
        F.year(ts).cast("int").alias("message_year"),
        F.month(ts).cast("int").alias("message_month"),
        F.dayofmonth(ts).cast("int").alias("message_day"),
        F.hour(ts).cast("int").alias("message_hour"),
        day_of_week(ts).alias("message_day_of_week"),
    ]


def fiscal_year(d: Column) -> Column:
    """The fiscal year starts in April and is named for the year it ends in."""
    return (F.year(d) + F.when(F.month(d) >= 4, 1).otherwise(0)).cast("int")


def quarter_end(d: Column) -> Column:
    """Last day of the quarter holding d."""
    return F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)


def calendar_columns(d: Column) -> list[Column]:
    """Calendar attributes, labels, fiscal year and period-end flags of a date.

    Month and day names are English, right-padded with spaces to 9 characters; the week is
    the ISO 8601 week, so 2024-12-31 is week 1 while its year stays 2024.
    """
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        day_of_week(d).alias("day_of_week"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        fiscal_year(d).alias("fiscal_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == quarter_end(d)).alias("is_quarter_end"),
        ((F.month(d) == 12) & (F.dayofmonth(d) == 31)).alias("is_year_end"),
    ]


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; NULL for a NULL date."""
    return F.dayofweek(d).isin(1, 7)
