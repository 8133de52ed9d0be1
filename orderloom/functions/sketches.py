"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, hll_sketch_agg, lit

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_hll_sketch(value: Column | str) -> Column:
    """Aggregate non-null strings into a HyperLogLog sketch.

    Spark's sketch ignores empty strings, so every value is prefixed to make sure they are counted.
    """
    return hll_sketch_agg(concat(lit("="), value), HLL_LG_CONFIG_K)
