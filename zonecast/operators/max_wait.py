"""Debounce with a maximum wait, so that continuous traffic cannot delay a mailing indefinitely.

Standard debouncing first splits the events into independent spans. Within a span, each burst starts at
the first event at least `max_wait` after the previous burst's start, so the starts form a chain from
the beginning of the span. A span that fits in one task is scanned sequentially. In a larger span, each
event points to the burst start that would follow it, and pointer doubling resolves the chain in a
logarithmic number of joins.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.times import to_micros
from zonecast.operators.debounce import (
    QUIET_PERIOD,
    deduplicate_arrivals,
    aggregate_bucket_spans,
    join_spans,
    merge_spans,
)
from zonecast.relational.keyed import union_all
from zonecast.relational.running import running_max, running_min, with_running_columns
from zonecast.scratch import materialize

MAX_WAIT = timedelta(seconds=10)

# Maximum span size held in memory by one task. Each event takes 32 bytes plus the channel name.
EVENTS_PER_TASK = 2_000_000

_SPAN_KEYS = ["channel", "span_us"]


def debounce_max_wait(
    notifications: DataFrame,
    quiet_period: timedelta = QUIET_PERIOD,
    max_wait: timedelta = MAX_WAIT,
    events_per_task: int = EVENTS_PER_TASK,
) -> DataFrame:
    """Group notifications into bursts per channel, each with its trigger `reason`: `quiet` or `max_wait`."""
    quiet_us = to_micros(quiet_period)
    wait_us = to_micros(max_wait)
    if wait_us <= 0:
        raise ValueError("the longest wait must be positive")
    events = materialize(deduplicate_arrivals(notifications))
    spans = materialize(
        merge_spans(aggregate_bucket_spans(events, quiet_period), quiet_us)
    )
    long_spans = spans.filter(f"last_us - first_us >= {wait_us}")
    oversized_spans = long_spans.filter(f"n_events > {events_per_task}")

    def count_by_timestamp(selected_spans: DataFrame) -> DataFrame:
        """Count the events at each distinct timestamp within the given spans."""
        span_events = join_spans(
            events, selected_spans, quiet_period
        ).withColumnRenamed("first_us", "span_us")
        return span_events.groupBy(*_SPAN_KEYS, "at_us").agg(
            F.count("*").alias("n_events")
        )

    parts = [
        spans.filter(f"last_us - first_us < {wait_us}"),
        _split_sequentially(
            count_by_timestamp(long_spans.filter(f"n_events <= {events_per_task}")),
            wait_us,
        ),
    ]
    (max_duration_us,) = oversized_spans.selectExpr("max(last_us - first_us)").first()
    if max_duration_us is not None:
        parts.append(
            _split_by_pointer_doubling(
                materialize(count_by_timestamp(oversized_spans)),
                wait_us,
                max_duration_us // wait_us,
            )
        )
    return union_all(parts).selectExpr(
        "channel",
        "timestamp_micros(first_us) AS first_at",
        "timestamp_micros(last_us) AS last_at",
        f"timestamp_micros(least(last_us + {quiet_us}, first_us + {wait_us})) AS fire_at",
        "n_events",
        f"if(first_us + {wait_us} < last_us + {quiet_us}, 'max_wait', 'quiet') AS reason",
    )


def _split_sequentially(event_counts: DataFrame, wait_us: int) -> DataFrame:
    def split_span(span: pa.Table) -> pa.Table:
        ordered = span.select(["at_us", "n_events"]).sort_by("at_us")
        times = ordered["at_us"].to_numpy()
        bounds = [0]
        while bounds[-1] < len(times):
            bounds.append(times.searchsorted(times[bounds[-1]] + wait_us))
        start_indices = np.array(bounds[:-1])
        end_indices = np.array(bounds[1:]) - 1
        return pa.table(
            {
                "channel": span["channel"][: len(start_indices)],
                "first_us": times[start_indices],
                "last_us": times[end_indices],
                "n_events": np.add.reduceat(
                    ordered["n_events"].to_numpy(), start_indices
                ),
            }
        )

    return event_counts.groupBy(_SPAN_KEYS).applyInArrow(
        split_span, "channel string, first_us bigint, last_us bigint, n_events bigint"
    )


def _split_by_pointer_doubling(
    event_counts: DataFrame, wait_us: int, max_chain_length: int
) -> DataFrame:
    deadlines = event_counts.selectExpr(
        *_SPAN_KEYS, f"at_us + {wait_us} AS due_us", "at_us"
    )
    timeline = union_all(
        [
            deadlines,
            event_counts.selectExpr(*_SPAN_KEYS, "at_us AS due_us", "at_us AS tick_us"),
        ]
    )
    descending_order = [-F.col("due_us"), F.isnull("tick_us")]
    pointers = with_running_columns(
        timeline, _SPAN_KEYS, descending_order, next_us=running_min("tick_us")
    )
    pointers = pointers.filter("at_us IS NOT NULL AND next_us IS NOT NULL").select(
        "channel", "at_us", "next_us"
    )

    burst_starts = event_counts.filter("at_us = span_us").select("channel", "at_us")
    for _ in range(max_chain_length.bit_length()):
        pointers = materialize(pointers)
        new_starts = burst_starts.join(pointers, ["channel", "at_us"]).selectExpr(
            "channel", "next_us AS at_us"
        )
        burst_starts = materialize(burst_starts.unionByName(new_starts))
        next_pointers = pointers.selectExpr(
            "channel", "at_us AS next_us", "next_us AS after_next_us"
        )
        pointers = pointers.join(next_pointers, ["channel", "next_us"]).selectExpr(
            "channel", "at_us", "after_next_us AS next_us"
        )

    with_starts = event_counts.join(
        burst_starts.withColumn("opening_us", F.col("at_us")),
        ["channel", "at_us"],
        "left",
    )
    return (
        with_running_columns(
            materialize(with_starts),
            _SPAN_KEYS,
            ["at_us"],
            first_us=running_max("opening_us"),
        )
        .groupBy("channel", "first_us")
        .agg(F.max("at_us").alias("last_us"), F.sum("n_events").alias("n_events"))
    )
