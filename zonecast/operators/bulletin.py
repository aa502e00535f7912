"""Build and render bulletins.

A bulletin grows with the number of zones, so it is never aggregated into one string. It is a DataFrame of
HTML fragments (*pieces*): a header, the sections and a footer. Their `html` in reading order forms the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.html import DEFAULT_TEMPLATE, Template
from zonecast.relational.keyed import union_all
from zonecast.relational.numbering import nulls_last, with_row_number
from zonecast.relational.skew import salted_join
from zonecast.scratch import materialize

ZONE_FIELDS = ["label", "country", "city"]
WEATHER_FIELDS = ["conditions", "temp_c"]
INFO_FIELDS = ["summary", "trivia", "image_url", "video_url"]

# Values of the `part` column.
HEADER, SECTION, FOOTER = 0, 1, 2


def section_order(collation: str | None = None) -> list[Column | str]:
    """Return the sort keys for sections. Labels sort as text, not by the offset they represent."""
    return [nulls_last("label", collation), "zone_id", "info_id"]


def reading_order(collation: str | None = None) -> list[Column | str]:
    """Return the sort keys for a document's pieces."""
    return ["part", *section_order(collation)]


def join_sections(
    zones: DataFrame, weather: DataFrame, zone_info: DataFrame
) -> DataFrame:
    """Return one section per `weather` row and zone description, dropping zones that lack either."""
    return salted_join(zone_info, weather.join(zones, "zone_id"), "zone_id", "info_id")


def rank_descriptions(
    zones: DataFrame, zone_info: DataFrame, collation: str | None = None
) -> DataFrame:
    """Join descriptions to zones and add `place`, which increases in the section order shared by all days."""
    ordered = salted_join(zone_info, zones, "zone_id", "info_id").orderBy(
        section_order(collation)
    )
    return materialize(ordered.withColumn("place", F.monotonically_increasing_id()))


def bulletin_rows(
    zones: DataFrame,
    weather: DataFrame,
    zone_info: DataFrame,
    collation: str | None = None,
) -> DataFrame:
    """Return the sections for each day in `weather`, with their `position` in that day's bulletin."""
    # Number the sections before joining the large text columns to keep those columns out of the sort.
    narrow_sections = join_sections(
        zones.select("zone_id", "label"),
        weather,
        zone_info.select("zone_id", "info_id"),
    )
    descriptions = salted_join(
        zone_info, zones.drop("label"), "zone_id", "info_id"
    ).drop("zone_id")
    return (
        with_row_number(
            narrow_sections, section_order(collation), "position", by=["forecast_date"]
        )
        .join(descriptions, "info_id")
        .withColumnRenamed("forecast_date", "report_date")
        .select(
            "report_date",
            "position",
            "zone_id",
            "info_id",
            *ZONE_FIELDS,
            *WEATHER_FIELDS,
            *INFO_FIELDS,
        )
    )


def render_sections(
    sections: DataFrame, template: Template = DEFAULT_TEMPLATE
) -> DataFrame:
    """Add each section's rendered `html` and its count of null template fields, `n_blank`."""
    null_count = F.expr(
        " + ".join(f"int({name} IS NULL)" for name in template.fields) or "0"
    )
    return sections.withColumns({"html": template.render(), "n_blank": null_count})


def assemble_bulletin(
    sections: DataFrame,
    documents: DataFrame,
    template: Template = DEFAULT_TEMPLATE,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return each document's pieces with their length, `n_chars`. Empty documents still get a header and footer.

    `documents` has one row per document, and its columns are the key that maps sections to documents.
    `kept` lists additional section columns to include in the output.
    """
    header_footer_map = F.create_map(
        F.lit(HEADER), F.lit(template.header), F.lit(FOOTER), F.lit(template.footer)
    )
    rendered = render_sections(sections, template).withColumn("part", F.lit(SECTION))
    return union_all(
        [
            rendered.select(
                *documents.columns, "part", "label", "zone_id", "info_id", "html", *kept
            ),
            documents.select("*", F.explode(header_footer_map).alias("part", "html")),
        ]
    ).withColumn("n_chars", F.length("html"))


def numbered_pieces(
    rows: DataFrame, report_dates: DataFrame, template: Template = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render `bulletin_rows` output as pieces for each date in `report_dates`, with the header at `position` 0."""
    max_positions = (
        union_all([report_dates, rows])
        .groupBy("report_date")
        .agg(F.expr("coalesce(max(position), 0) AS position"))
    )
    return union_all(
        [
            render_sections(rows, template).select(
                "report_date", "position", "zone_id", "info_id", "html"
            ),
            report_dates.withColumns(
                {"position": F.lit(0), "html": F.lit(template.header)}
            ),
            max_positions.withColumns(
                {"position": F.col("position") + 1, "html": F.lit(template.footer)}
            ),
        ]
    )


def measure_documents(pieces: DataFrame, key: str) -> DataFrame:
    """Compute `n_sections` and `body_chars` per document. `body_chars` is null if any piece is null."""
    return pieces.groupBy(key).agg(
        F.expr(f"count_if(part = {SECTION}) AS n_sections"),
        F.expr("if(count(n_chars) = count(*), sum(n_chars), NULL) AS body_chars"),
    )


def paginate(
    sections: DataFrame, page_size: int, template: Template = DEFAULT_TEMPLATE
) -> DataFrame:
    """Split one day's sections into standalone pages of up to `page_size` sections, numbered per label."""
    numbered = with_row_number(sections, ["zone_id", "info_id"], "place", by=["label"])
    pages = (
        render_sections(numbered, template)
        .groupBy("label", F.expr(f"(place - 1) div {page_size} + 1 AS page_no"))
        .agg(
            F.expr("int(count(*)) AS n_sections"),
            F.expr("count(html) = count(*) AS is_whole"),
            F.expr(
                "array_join(sort_array(collect_list(struct(place, html))).html, '') AS body"
            ),
        )
    )
    html = F.when(
        F.col("is_whole"),
        F.concat(F.lit(template.header), "body", F.lit(template.footer)),
    )
    return pages.select("label", "page_no", "n_sections", html.alias("html"))
