"""Shared defaults and helpers for the predefined queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from zonecast.scratch import new_checkpoint_path
from zonecast.sources.warehouse import Warehouse

# Default report date for the queries.
REPORT_DATE = date(2024, 2, 29)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, purpose: str
) -> Warehouse:
    """Create a warehouse in the shared checkpoint directory, seeded from the tables in `data_dir`."""
    return Warehouse(spark, new_checkpoint_path(spark, purpose), inputs=data_dir)
