"""Parse raw JSON import lines into typed rows for their destination tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.json import strict_cast, is_non_null, with_json_fields
from zonecast.operators.rules import exceeds_length_limit, default_value
from zonecast.relational.keyed import select_with_pushdown_barrier
from zonecast.sources.tables import Table


def parse_import_lines(
    lines: DataFrame, tables: Sequence[Table], run_at: datetime | None = None
) -> DataFrame:
    """Parse the lines destined for `tables` in one pass, casting each to its table's schema.

    The result has the input columns, the value columns of all tables, and `problem`: `bad_json`,
    `bad_type`, `too_long` or null. IDs and unknown keys are ignored. An omitted column is null, or takes
    its default if `run_at` is provided.
    """
    types = {
        name: data_type
        for table in tables
        for name, data_type in table.value_types.items()
    }
    target_lines = lines.filter(F.col("dest").isin([table.name for table in tables]))
    parsed = with_json_fields(
        target_lines, "fields_json", {f"raw_{name}": name for name in types}
    )
    values = {
        name: strict_cast(f"raw_{name}", data_type) for name, data_type in types.items()
    }
    problem = F.when(~F.col("is_object"), "bad_json")
    for table in tables:
        if run_at and (name := table.defaults_to_now):
            values[name] = F.when(
                F.isnull(f"raw_{name}"), default_value(table, run_at)
            ).otherwise(values[name])
        table_problem = F.when(_has_wrong_type(table), "bad_type").when(
            exceeds_length_limit(table), "too_long"
        )
        problem = problem.when(F.col("dest") == table.name, table_problem)
    return select_with_pushdown_barrier(
        parsed.withColumns(values), [*lines.columns, *types], {"problem": problem}
    )


def _has_wrong_type(table: Table) -> Column:
    has_mismatch = F.lit(False)
    for name in table.value_types:
        has_mismatch |= is_non_null(f"raw_{name}") & F.isnull(name)
    return has_mismatch


def trace_defaults(
    lines: DataFrame, tables: Sequence[Table], run_at: datetime
) -> DataFrame:
    """Return the value and `origin` of the table's defaulted column for each line that is a JSON object.

    The origin is `default` for an omitted key, `explicit_null` for a JSON null, `given` for a valid
    value, and `invalid` otherwise.
    """
    target_lines = lines.filter(F.col("dest").isin([table.name for table in tables]))
    paths = {f"raw_{table.defaults_to_now}": table.defaults_to_now for table in tables}
    origins, values = [], {}
    for table in tables:
        name = table.defaults_to_now
        is_target = F.col("dest") == table.name
        raw = F.col(f"raw_{name}")
        typed_value = strict_cast(raw, table.types[name])
        origin = (
            F.when(raw.isNull(), "default")
            .when(F.is_variant_null(raw), "explicit_null")
            .when(typed_value.isNotNull(), "given")
            .otherwise("invalid")
        )
        origins.append(F.when(is_target & F.col("is_object"), origin))
        values[name] = F.when(
            is_target,
            F.when(raw.isNull(), default_value(table, run_at)).otherwise(typed_value),
        )
    parsed = with_json_fields(target_lines, "fields_json", paths)
    traced = select_with_pushdown_barrier(
        parsed, ["line_id", "dest"], {"origin": F.coalesce(*origins), **values}
    )
    return traced.filter("origin IS NOT NULL")
