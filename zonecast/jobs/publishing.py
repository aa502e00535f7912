"""Publish bulletins as HTML documents."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.html import DEFAULT_TEMPLATE, Template
from zonecast.operators.archive import (
    explode_daily_sections,
    aggregate_monthly_weather,
    range_partition_sections,
)
from zonecast.operators.bulletin import (
    FOOTER,
    HEADER,
    SECTION,
    assemble_bulletin,
    bulletin_rows,
    join_sections,
    measure_documents,
    numbered_pieces,
    reading_order,
)
from zonecast.operators.forecasts import build_date_spine, latest_per_zone
from zonecast.relational.keyed import union_all
from zonecast.scratch import materialize
from zonecast.sources.documents import document_digests, write_documents
from zonecast.sources.tables import FORECASTS, ZONE_INFO, ZONES, InputFolder
from zonecast.sources.warehouse import Snapshot

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Bulletin:
    """One day's HTML fragments. `is_null` means a null section made the document null, so it was not written."""

    pieces: DataFrame
    is_null: bool


def publish_daily_bulletin(
    source: Snapshot | InputFolder,
    report_date: date,
    output_dir: str,
    template: Template = DEFAULT_TEMPLATE,
    collation: str | None = None,
) -> Bulletin:
    """Write the bulletin for `report_date` to a new directory, or log a warning if it is null."""
    weather = latest_per_zone(source.read(FORECASTS), report_date)
    rows = bulletin_rows(source.read(ZONES), weather, source.read(ZONE_INFO), collation)
    fragments = materialize(
        numbered_pieces(
            rows, source.spark.sql("SELECT ? AS report_date", [report_date]), template
        )
    )
    is_null = not fragments.filter("html IS NULL").isEmpty()
    if is_null:
        _logger.warning(
            "The bulletin of %s is null and was not written: a section has a null value",
            report_date,
        )
    else:
        write_documents(fragments, ["position"], output_dir)
    return Bulletin(fragments, is_null)


def bulletin_archive(
    source: Snapshot | InputFolder,
    output_dir: str,
    template: Template = DEFAULT_TEMPLATE,
    collation: str | None = None,
) -> DataFrame:
    """Write all non-null daily bulletins to a new directory and return each day's size and digest."""
    forecasts = source.read(FORECASTS)
    daily_weather = latest_per_zone(forecasts).withColumnRenamed(
        "forecast_date", "report_date"
    )
    monthly_weather = materialize(aggregate_monthly_weather(daily_weather, template))
    # Materialize only the monthly rows between steps; re-rendering is cheaper than storing the HTML twice.
    monthly_sections = materialize(
        join_sections(source.read(ZONES), monthly_weather, source.read(ZONE_INFO))
    )
    sections = explode_daily_sections(monthly_sections)
    sizes = materialize(
        measure_documents(
            assemble_bulletin(sections, build_date_spine(forecasts), template),
            "report_date",
        )
    )
    valid_dates = sizes.filter("body_chars IS NOT NULL").select("report_date")
    fragments = assemble_bulletin(
        range_partition_sections(monthly_sections, valid_dates, collation),
        valid_dates,
        template,
    )
    # A union concatenates its inputs' partitions in order: headers, then sections, then footers.
    ordered_fragments = union_all(
        fragments.filter(F.col("part") == part) for part in (HEADER, SECTION, FOOTER)
    )
    write_documents(
        ordered_fragments, reading_order(collation), output_dir, in_ranges=True
    )
    return sizes.join(document_digests(source.spark, output_dir), "report_date", "left")
