"""Mergeable HyperLogLog sketches for approximate distinct customer counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def customer_sketch() -> Column:
    """Aggregate non-null customer ids into an HLL sketch. Merge sketches with ``hll_union_agg``."""
    return hll_sketch_agg("id_cliente", _HLL_LG_CONFIG_K)
