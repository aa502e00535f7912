"""Check that approximate aggregations stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from tests.support import read_input, collect_sorted_rows, run_sql
from zonecast.operators import service_health
from zonecast.plans import mail, monitoring, weather
from zonecast.plans.sql import equivalent_sql
from zonecast.sources.tables import RECEIPTS, RESPONSES, ZONES


def is_count_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_quantile_within_tolerance(estimate, probability, values):
    sorted_values = sorted(values)
    rank_tolerance = 0.01 * len(values) + 1
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    return (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def test_approx_failing_zones_within_tolerance(spark, data_dir):
    failing_zones = defaultdict(set)
    for _, zone, run_at, _, error in read_input(data_dir, RESPONSES):
        if error is not None:
            failing_zones[run_at.date(), error].add(zone)

    estimates = collect_sorted_rows(monitoring.approx_failing_zones(spark, data_dir))

    assert [row[:2] for row in estimates] == sorted(failing_zones)
    assert all(
        is_count_within_tolerance(estimate, len(failing_zones[date, error]))
        for date, error, estimate in estimates
    )


def test_heavy_request_zones_within_tolerance(spark, data_dir):
    counts = Counter(
        (run_at.date(), zone)
        for _, zone, run_at, _, _ in read_input(data_dir, RESPONSES)
    )
    daily_totals = Counter(date for date, _ in counts.elements())

    heavy_hitters = collect_sorted_rows(monitoring.heavy_request_zones(spark, data_dir))

    assert {row[:2] for row in heavy_hitters} >= {
        key for key, n in counts.items() if n >= 0.02 * daily_totals[key[0]]
    }
    for date, zone, estimate, daily_total in heavy_hitters:
        assert daily_total == daily_totals[date]
        assert (
            counts[date, zone]
            >= 0.01 * daily_total
            >= abs(estimate - counts[date, zone])
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    responses = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 OR id % 150 = 2 THEN -2 ELSE id END AS zone_id",
        "timestamp_seconds(0) AS run_at",
        "'down' AS error",
    )

    ((*_, estimate),) = collect_sorted_rows(
        service_health.approx_failing_zones(responses)
    )
    heavy_hitters = dict(
        collect_sorted_rows(
            service_health.heavy_request_zones(responses), "zone_id", "approx_rows"
        )
    )

    assert is_count_within_tolerance(estimate, 194_002)
    assert heavy_hitters.keys() == {-1, -2}
    assert (
        abs(heavy_hitters[-1] - 100_000) <= 3_000
        and abs(heavy_hitters[-2] - 6_000) <= 3_000
    )


def test_approx_mail_reach_within_tolerance(spark, data_dir):
    addresses = dict(
        collect_sorted_rows(run_sql(data_dir, equivalent_sql("addresses")))
    )
    recipients_by_date = defaultdict(set)
    for member, _, fire_at, _, error in read_input(data_dir, RECEIPTS):
        if error is None and member in addresses:
            recipients_by_date[fire_at.date()].add(addresses[member])

    estimates = collect_sorted_rows(mail.approx_mail_reach(spark, data_dir))

    assert [date for date, _, _ in estimates] == sorted(recipients_by_date)
    for date, daily_reach, weekly_reach in estimates:
        assert is_count_within_tolerance(daily_reach, len(recipients_by_date[date]))
        assert is_count_within_tolerance(
            weekly_reach,
            len(
                set().union(
                    *(
                        recipients_by_date[date - timedelta(days_ago)]
                        for days_ago in range(7)
                    )
                )
            ),
        )


def test_approx_notification_lag_within_tolerance(spark, data_dir):
    lags = defaultdict(list)
    for channel, ts, recorded_at in collect_sorted_rows(
        run_sql(data_dir, equivalent_sql("payloads")), "channel", "ts", "recorded_at"
    ):
        if recorded_at:
            lags[channel, ts.date()].append(
                (ts - recorded_at) // timedelta(microseconds=1)
            )

    estimates = collect_sorted_rows(monitoring.approx_notification_lag(spark, data_dir))

    assert [row[:4] for row in estimates] == sorted(
        (*key, len(values), max(values)) for key, values in lags.items()
    )
    for channel, date, _, _, median, p99 in estimates:
        assert is_quantile_within_tolerance(
            median, 0.5, lags[channel, date]
        ) and is_quantile_within_tolerance(p99, 0.99, lags[channel, date])


def test_approx_temperature_quantiles_within_tolerance(spark, data_dir):
    labels = {
        zone: label
        for zone, label, _, _ in read_input(data_dir, ZONES)
        if label is not None
    }
    readings = run_sql(data_dir, equivalent_sql("readings"))
    temperatures = defaultdict(list)
    for zone, month, temp_c in collect_sorted_rows(
        readings, "zone_id", "month_start", "temp_c"
    ):
        if zone in labels:
            temperatures[labels[zone], month].append(temp_c)

    estimates = collect_sorted_rows(
        weather.approx_temperature_quantiles(spark, data_dir)
    )

    assert [row[:3] for row in estimates] == sorted(
        (*key, len(values)) for key, values in temperatures.items()
    )
    for label, month, _, *quantiles in estimates:
        for estimate, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert is_quantile_within_tolerance(
                estimate, probability, temperatures[label, month]
            )
