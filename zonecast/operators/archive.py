"""Build multi-day bulletin archives, shuffling sections at monthly granularity.

A section's large text columns are identical across days; only its weather varies. The text is therefore joined and
sorted once per month, with the weather nested in a `days` array, and exploded to daily rows after the last shuffle.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.html import Template
from zonecast.operators.bulletin import section_order
from zonecast.session import shuffle_width

# Each task writes one file per day, so a minimum task size avoids many small files for small archives.
_MIN_SECTIONS_PER_TASK = 16_000
_MONTH = "trunc(report_date, 'month') AS month"


def aggregate_monthly_weather(weather: DataFrame, template: Template) -> DataFrame:
    """Aggregate daily weather to one row per zone and `month`, collecting the date and template fields in `days`."""
    required_columns = {"report_date", *map(str.lower, template.fields)} - {"zone_id"}
    day_struct = F.struct(
        *(name for name in weather.columns if name in required_columns)
    )
    return weather.groupBy("zone_id", F.expr(_MONTH)).agg(
        F.collect_list(day_struct).alias("days")
    )


def explode_daily_sections(monthly_sections: DataFrame) -> DataFrame:
    """Explode each monthly section into one row per element of `days`."""
    return monthly_sections.select("*", F.inline("days")).drop("month", "days")


def range_partition_sections(
    monthly_sections: DataFrame, days: DataFrame, collation: str | None = None
) -> DataFrame:
    """Return the sections for each `report_date` in `days`, range-partitioned by month and section order."""
    dates_by_month = days.groupBy(F.expr(_MONTH)).agg(
        F.collect_list("report_date").alias("dates")
    )
    # Safe to broadcast: there is at most one row per calendar month.
    filtered = (
        monthly_sections.join(F.broadcast(dates_by_month), "month")
        .withColumn(
            "days",
            F.expr("filter(days, day -> array_contains(dates, day.report_date))"),
        )
        .drop("dates")
    )
    return explode_daily_sections(
        filtered.repartitionByRange(
            _estimate_range_partitions(filtered), "month", *section_order(collation)
        )
    )


def _estimate_range_partitions(monthly_sections: DataFrame) -> int:
    """Estimate a partition count that keeps even a partition of full months within the target size once exploded.

    Without an explicit count, Spark would coalesce partitions based on their size before the explode.
    """
    n_rows, n_sections, max_days = monthly_sections.selectExpr(
        "count(*)", "sum(size(days))", "max(size(days))"
    ).first()
    if not n_sections:
        return 1
    sections_per_partition = max(
        n_sections / shuffle_width(monthly_sections.sparkSession),
        _MIN_SECTIONS_PER_TASK,
    )
    return ceil(n_rows * max_days / sections_per_partition)
