"""Predict whether each zone's next call to the weather service will fail."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.times import DAY_MICROS, timestamp_literal
from zonecast.relational.keyed import scalar
from zonecast.relational.running import running_max, with_running_columns, total
from zonecast.scratch import materialize

# A run whose failure rate exceeds the baseline by more than this is treated as a service-wide outage.
_OUTAGE_EXCESS = 0.25

# Features are rounded so that any number of examples aggregates to a few thousand distinct rows.
_FEATURES = {
    "failed_last": "int(is_failing)",
    "log_days_failing": f"if(is_failing, round(log1p(coalesce(failed_us - ok_us, 0) / {DAY_MICROS}), 1), 0)",
    # The zone's log-odds of failure, smoothed toward those of a typical zone when it has few calls.
    "log_odds": "round(ln((n_failed + 0.3D) / (n_ok + 4)), 1)",
}


def fetch_failure_risk(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on runs before `cutoff`, then predict the failure `risk` of each zone's first call in every later run.

    The model is a logistic regression on the zone's call history. It is fitted on distinct examples weighted
    by count, so training iterations do not rescan the history.
    """
    is_before_cutoff = F.col("run_at") < timestamp_literal(cutoff)
    examples = _build_examples(responses, is_before_cutoff)
    training = materialize(
        examples.filter(is_before_cutoff & F.isnotnull("label"))
        .groupBy("label", *_FEATURES)
        .count()
    )
    n_failed, n_calls = training.selectExpr(
        "coalesce(sum(label * count), 0)", "coalesce(sum(count), 0)"
    ).first()
    holdout = examples.filter(~is_before_cutoff)
    if n_failed in (0, n_calls):
        scored = holdout.withColumn("risk", F.lit((n_failed + 0.5) / (n_calls + 1)))
    else:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            assembler.transform(training)
        )
        scored = model.transform(assembler.transform(holdout)).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select("zone_id", "run_at", "failed", "risk")


def _build_examples(responses: DataFrame, is_before_cutoff: Column) -> DataFrame:
    """Build an example from each zone's first call in each run, with features from its earlier runs only.

    Service-wide outages carry no signal about individual zones. Calls during an outage get a null `label`,
    which excludes them from both the zone's history and the training set.
    """
    failed = F.expr("min_by(error IS NOT NULL, seq) AS failed")
    calls = materialize(responses.groupBy("zone_id", "run_at").agg(failed))
    runs = calls.groupBy("run_at").agg(F.expr("avg(int(failed)) AS failed_share"))
    baseline_failure_rate = scalar(runs.filter(is_before_cutoff), "avg(failed_share)")
    outages = materialize(
        runs.filter(F.col("failed_share") > baseline_failure_rate + _OUTAGE_EXCESS)
    )
    label = F.col("label")
    run_at_us = F.unix_micros("run_at")
    calls_with_outages = calls.join(outages, "run_at", "left")
    with_history = with_running_columns(
        calls_with_outages.withColumn(
            "label", F.expr("if(failed_share IS NULL, int(failed), NULL)")
        ),
        ["zone_id"],
        [run_at_us],
        sample=calls,
        n_failed=total(label, inclusive=False),
        n_ok=total(1 - label, inclusive=False),
        failed_us=running_max(F.when(label == 1, run_at_us), inclusive=False),
        ok_us=running_max(F.when(label == 0, run_at_us), inclusive=False),
    )
    return materialize(
        with_history.fillna(0, ["n_failed", "n_ok"])
        .withColumn("is_failing", F.expr("coalesce(failed_us > ok_us, n_failed > 0)"))
        .selectExpr(
            "zone_id",
            "run_at",
            "failed",
            "label",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )
