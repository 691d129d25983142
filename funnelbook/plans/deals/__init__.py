"""Sales reports on the curated deals: forecast, aging, renewals, owners, cohorts and segments."""

from funnelbook.plans.deals.memberships import membership_retention
from funnelbook.plans.deals.open_deals import (
    stage_aging,
    stalest_deals,
    weighted_forecast,
)
from funnelbook.plans.deals.renewals import renewal_outlook
from funnelbook.plans.deals.wins import (
    deal_cohorts,
    deal_segment_totals,
    owner_scorecard,
    won_deals_by_route,
)

__all__ = [
    "deal_cohorts",
    "deal_segment_totals",
    "membership_retention",
    "owner_scorecard",
    "renewal_outlook",
    "stage_aging",
    "stalest_deals",
    "weighted_forecast",
    "won_deals_by_route",
]
