"""Deal history rebuilt from raw versions: stage intervals, transitions, month-end snapshots and win probabilities."""

from funnelbook.plans.history.bridge import funnel_value_bridge, funnel_value_movements
from funnelbook.plans.history.conversion import funnel_conversion
from funnelbook.plans.history.month_ends import month_end_stage_counts
from funnelbook.plans.history.stays import (
    deal_stage_history,
    stage_transitions,
    stage_win_chances,
)
from funnelbook.plans.history.yields import funnel_value_yield

__all__ = [
    "deal_stage_history",
    "funnel_conversion",
    "funnel_value_bridge",
    "funnel_value_movements",
    "funnel_value_yield",
    "month_end_stage_counts",
    "stage_transitions",
    "stage_win_chances",
]
