"""Wrappers around Spark's built-in fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# At this size, the frequent-items sketch overestimates a count by at most 3.5 / 4096 of the total.
_MAX_ITEMS_TRACKED = 3000
FREQUENCY_ERROR_BOUND = 3.5 / 4096


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch for approximate distinct counts."""
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def frequent_items_sketch(value: Column | str) -> Column:
    """Aggregate values into a frequent-items sketch for approximate top-k queries."""
    return F.call_function("approx_top_k_accumulate", value, F.lit(_MAX_ITEMS_TRACKED))


def merge_frequent_items_sketches(sketch: Column | str) -> Column:
    return F.call_function("approx_top_k_combine", sketch, F.lit(_MAX_ITEMS_TRACKED))


def get_frequent_items(sketch: Column | str, n: int) -> Column:
    """Return up to `n` (`item`, `count`) structs, omitting items whose count is within the sketch's error."""
    return F.call_function("approx_top_k_estimate", sketch, F.lit(n))
