"""Fixed-size sketches that merge across partitions, tuned to the reports' accuracy guarantees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch. Use `hll_sketch_estimate` to estimate the distinct count."""
    return F.hll_sketch_agg(value, _HLL_LOG_REGISTERS)


def approx_quantiles(value: Column | str, probabilities: Sequence[float]) -> Column:
    """Aggregate values into an array of approximate quantiles, each of which occurs in the input."""
    return F.percentile_approx(value, list(probabilities), _QUANTILE_ACCURACY)
