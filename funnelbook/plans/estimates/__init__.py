"""Sketch-based approximate aggregations with stated error bounds, computed in one pass without shuffling input rows."""

from funnelbook.plans.estimates.amounts import approx_amount_quantiles
from funnelbook.plans.estimates.counts import (
    approx_heavy_customers,
    approx_stage_crosstab,
    approx_trailing_customers,
)

__all__ = [
    "approx_amount_quantiles",
    "approx_heavy_customers",
    "approx_stage_crosstab",
    "approx_trailing_customers",
]
