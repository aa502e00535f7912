"""Table constraints as data quality checks. Each check returns the rows that violate its constraint."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import exceeds_length
from zonecast.functions.times import timestamp_literal, to_utc_ntz
from zonecast.relational.skew import salted_join
from zonecast.sources.tables import Table

# A link must be an HTTP(S) URL and contain no characters that terminate an HTML attribute or tag.
_LINK_START = r"\A(?i)https?://[a-z0-9]"
_UNSAFE_IN_LINK = r'[\x00-\x20"<>]'


def default_value(table: Table, run_at: datetime) -> Column:
    """Return `run_at` in UTC, cast to the date or timestamp type of the table's defaulted column."""
    return to_utc_ntz(timestamp_literal(run_at)).cast(
        table.types[table.defaults_to_now]
    )


def apply_defaults(df: DataFrame, table: Table, run_at: datetime) -> DataFrame:
    """Add the table's defaulted column if it is missing from `df`. Nulls in an existing column are preserved."""
    if table.defaults_to_now is None or table.defaults_to_now in df.columns:
        return df
    return df.withColumn(table.defaults_to_now, default_value(table, run_at))


def exceeds_length_limit(table: Table) -> Column:
    """Return a predicate that is true if any string column exceeds its length limit."""
    is_too_long = F.lit(False)
    for name, limit in table.limits.items():
        is_too_long |= exceeds_length(name, limit)
    return is_too_long


def truncate_to_limits(df: DataFrame, table: Table) -> DataFrame:
    """Truncate string columns to their length limits. For valid rows this only removes trailing spaces."""
    return df.withColumns(
        {name: F.substring(name, 1, limit) for name, limit in table.limits.items()}
    )


def check_lengths(df: DataFrame, table: Table) -> DataFrame:
    """Return values over their length limit, labeled `trimmed` if the excess is only spaces, else `rejected`."""
    violations = []
    for name, limit in table.limits.items():
        is_rejected = exceeds_length(name, limit)
        violation = F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.col(table.id_column).alias("row_id"),
            F.length(name).alias("n_chars"),
            F.when(is_rejected, "rejected").otherwise("trimmed").alias("verdict"),
            F.when(~is_rejected, F.substring(name, 1, limit)).alias("accepted_value"),
        )
        violations.append(F.when(F.length(name) > limit, violation))
    return df.select(F.inline(F.array(*violations))).filter("n_chars IS NOT NULL")


def check_unique(
    df: DataFrame, keys: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return duplicate keys with their count, `n_rows`. Null keys are violations only if `primary` is set."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return key_counts.filter(
        f"n_rows > 1 OR {has_null}" if primary else f"n_rows > 1 AND NOT ({has_null})"
    )


def with_primary_key_check(rows: DataFrame, table: Table) -> DataFrame:
    """Add a `problem` column that flags primary key violations as `null_id` or `repeated_id`."""
    key = table.id_column
    invalid_keys = check_unique(rows, [key], primary=True)
    # Rows may be exact duplicates, so only their position in the files can be used to salt a skewed ID.
    with_counts = salted_join(
        rows.withColumn("_row", F.monotonically_increasing_id()),
        invalid_keys,
        key,
        "_row",
        "left",
    )
    problem = F.when(F.isnull(key), "null_id").when(
        F.isnotnull("n_rows"), "repeated_id"
    )
    return with_counts.select(*rows.columns, problem.alias("problem"))


def check_references(
    child: DataFrame, parent: DataFrame, foreign_key: str, row_id: str
) -> DataFrame:
    """Return orphaned child rows, whose foreign key matches no parent. Null foreign keys are allowed."""
    return salted_join(
        child.filter(F.isnotnull(foreign_key)),
        parent.select(foreign_key),
        foreign_key,
        row_id,
        "left_anti",
    )


def with_zone_check(
    rows: DataFrame, zones: DataFrame, row_id: str, sample: DataFrame | None = None
) -> DataFrame:
    """Add `zone_is_unknown`, which is true if `zone_id` is non-null and has no match in `zones`."""
    return (
        salted_join(
            rows,
            zones.selectExpr("zone_id", "true AS _is_zone"),
            "zone_id",
            row_id,
            "left",
            sample,
        )
        .withColumn(
            "zone_is_unknown", F.expr("zone_id IS NOT NULL AND _is_zone IS NULL")
        )
        .drop("_is_zone")
    )


def zone_usage(
    zones: DataFrame, forecasts: DataFrame, zone_info: DataFrame
) -> DataFrame:
    """Count the rows that reference each zone, and mark unreferenced zones as `deletable`."""
    usage = zones.select("zone_id")
    for name, child in {"n_forecasts": forecasts, "n_info": zone_info}.items():
        usage = usage.join(
            child.groupBy("zone_id").agg(F.count("*").alias(name)), "zone_id", "left"
        )
    return usage.fillna(0).withColumn(
        "deletable", F.expr("n_forecasts = 0 AND n_info = 0")
    )


def check_media_links(zone_info: DataFrame) -> DataFrame:
    """Return image and video links that are missing, are not HTTP(S) URLs, or are unsafe to embed in HTML."""
    url = F.col("url")
    problem = (
        F.when(url.isNull() | (url == ""), "missing")
        .when(~url.rlike(_LINK_START), "bad_start")
        .when(url.rlike(_UNSAFE_IN_LINK), "unsafe_character")
    )
    links = zone_info.unpivot(
        "info_id", ["image_url", "video_url"], "column_name", "url"
    )
    return links.withColumn("problem", problem).filter("problem IS NOT NULL")


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Compute row, null and distinct counts per column, plus the total length for string columns."""
    string_df = df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in table.columns)
    )
    unpivoted = string_df.unpivot([], table.columns, "column_name", "value").withColumn(
        "n", F.lit(1)
    )
    # Zero-weight placeholder rows keep every column in the profile even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(table.columns)).alias("column_name")
    )
    string_columns = [
        name for name, data_type in table.types.items() if data_type == "string"
    ]
    return (
        unpivoted.unionByName(
            placeholders.withColumn("n", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy(F.lit(table.name).alias("table_name"), "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("coalesce(sum(n * length(value)), 0) AS n_chars"),
        )
        .withColumn(
            "n_chars",
            F.when(F.col("column_name").isin(string_columns), F.col("n_chars")),
        )
    )
