"""Firm matching and reporting across the CRM and the ledger, which have no common key and are joined by name."""

from funnelbook.plans.firms.accounts import account_clusters
from funnelbook.plans.firms.bookings import won_deal_first_sale, won_deals_vs_ledger
from funnelbook.plans.firms.links import (
    customer_company_links,
    customer_company_near_matches,
)
from funnelbook.plans.firms.resolution import (
    customer_company_resolution,
    firm_directory,
)
from funnelbook.plans.firms.revenue import (
    division_revenue_attribution,
    run_revenue_attribution,
    won_deal_revenue,
)

__all__ = [
    "account_clusters",
    "customer_company_links",
    "customer_company_near_matches",
    "customer_company_resolution",
    "division_revenue_attribution",
    "firm_directory",
    "run_revenue_attribution",
    "won_deal_first_sale",
    "won_deal_revenue",
    "won_deals_vs_ledger",
]
