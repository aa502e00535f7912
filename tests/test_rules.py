from __future__ import annotations

from tests.support import MORNING, TODAY, frame, collect_sorted_rows
from zonecast.operators.rules import apply_defaults, check_unique
from zonecast.sources.tables import FORECASTS, LOG_LINES, ZONES


def test_omitted_column_defaults_to_run_date_or_timestamp(spark):
    df = frame(spark, "id bigint", [(1,)])

    assert collect_sorted_rows(apply_defaults(df, FORECASTS, MORNING)) == [(1, TODAY)]
    assert collect_sorted_rows(apply_defaults(df, LOG_LINES, MORNING)) == [(1, MORNING)]
    assert collect_sorted_rows(apply_defaults(df, ZONES, MORNING)) == [(1,)]


def test_explicit_null_is_not_replaced_by_default(spark):
    assert collect_sorted_rows(
        apply_defaults(
            frame(spark, "forecast_date date", [(None,)]), FORECASTS, MORNING
        )
    ) == [(None,)]


def test_null_keys_violate_primary_key_but_not_unique_constraint(spark):
    df = frame(
        spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (None, 1), (None, 1), (2, None)]
    )

    assert collect_sorted_rows(check_unique(df, ["a", "b"])) == [(1, 1, 2)]
    assert collect_sorted_rows(check_unique(df, ["a", "b"], primary=True)) == [
        (None, 1, 2),
        (1, 1, 2),
        (2, None, 1),
    ]
