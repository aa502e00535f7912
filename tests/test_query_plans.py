"""Test physical plan properties that matter on a cluster but cannot be verified from results on small tables."""

from __future__ import annotations

import re

import pytest

from zonecast.plans.catalog import QUERIES
from zonecast.relational.keyed import filter_to_range
from zonecast.sources.tables import RESPONSES, load_table


@pytest.fixture
def plan_of(spark, data_dirs, capsys, setting):
    """Return a function that gets a query's physical plan as if its tables were too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name):
        QUERIES[name](spark, data_dirs["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "parse_observations",
        "failure_log",
        "local_day_forecasts",
        "refresh_run_report",
        "response_shape_drift",
        "capture_changes",
        "debounce",
        "burst_contents",
        "quiet_period_sweep",
        "unnotified_forecasts",
        "render_sections",
        "bulletin_coverage",
        "forecast_gaps",
        "last_known_forecasts",
        "resend_list",
        "zone_outages",
    ],
)
def test_plan_avoids_broadcasts_cross_joins_python_udfs_and_json_shuffles(
    plan_of, name
):
    plan = plan_of(name)

    assert not re.search("Broadcast|Cartesian|EvalPython|InArrow|InPandas", plan)
    assert get_shuffled_columns(plan)
    assert not get_shuffled_columns(plan) & {"body", "payload"}


@pytest.mark.parametrize(
    "name",
    ["failure_log", "local_day_forecasts", "approx_notification_lag", "apply_defaults"],
)
def test_filters_do_not_reparse_json(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_section_rendering_pushes_down_date_filter(plan_of):
    assert "EqualTo(forecast_date,2024-02-28)" in plan_of("render_safe_sections")


def test_batch_range_filter_is_pushed_down_to_history_scan(spark, data_dirs, capsys):
    history_df = load_table(spark, data_dirs["sample"], RESPONSES)

    filter_to_range(history_df, spark.range(5, 10).toDF("seq"), "seq").explain(
        "formatted"
    )

    assert (
        "GreaterThanOrEqual(seq,5), LessThanOrEqual(seq,9)" in capsys.readouterr().out
    )


def test_debounce_prunes_payload_column(plan_of):
    assert "payload" not in plan_of("debounce")


@pytest.mark.parametrize("name", ["daily_extremes", "logged_failure_causes"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan_of(name))
