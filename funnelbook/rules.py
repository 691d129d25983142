"""Business rules that parameterize the jobs.

The reported funnels and their stage groupings are configured in the ``label_rules`` table.
All other business-specific settings are fields of :class:`Rules`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# Default as-of date for the standard reports.
REPORTING_DATE = date(2026, 1, 1)

# Default cutoffs: the models and the sales forecast train on rows before these dates.
TRAINING_CUTOFF = date(2025, 1, 1)
FORECAST_CUTOFF = date(2025, 7, 1)

# Membership tier codes mapped to their display names in reports.
TIER_NAMES = {
    "Standard": "Full Member",
    "Premium": "Renewal - No Hours",
    "VIP": "Renewal + Advisory Hours",
}

# Substrings, by product column, that suggest a product belongs to the division.
PRODUCT_SEARCH = {
    "product_name": (
        "Acquirer",
        "Divestment",
        "OCL",
        "Owners",
        "Advisory",
        "Fitness",
        "Appraisal",
        "Funding Plan",
        "Partner Exit",
    ),
    "short_name": ("NW", "Acq", "Div"),
}

# Substrings, by product column, that match the only division product sold by the parent firm.
EXCEPTION_SEARCH = {"product_name": ("Owners Summit", "OWS"), "product_code": ("OWS",)}


@dataclass(frozen=True)
class Rules:
    """Names, codes and thresholds for one division. The defaults describe the advisory division "NW".

    Attributes:
        test_name_terms: A deal whose name contains any of these is a test deal.
        tier_names: Display names of membership tiers; other tiers are shown as stored.
        delivered_stage: Overdue renewals in this stage get a separate status.
        renewal_horizon_days: A renewal at most this many days ahead is due soon.
        fallback_order: Sort order for stages and funnels with no matching rule.
        primary_source: Source label for matrix rows from the division's own funnels.
        cross_sold_source: Source label for matrix rows from the general sales funnel.
        sales_funnel_id: Id of the corporate group's general sales funnel.
        no_product: Product type of a deal that includes none of the division's products.
        won_stage: Stage assigned to cross-sold deals.
        won_group: Stage group of ``won_stage``.
        won_group_order: Sort order of ``won_group``.
        profiled_funnels: Raw labels of the funnels to profile; defaults to the reported funnels in ``label_rules``.
        property_name: CRM property to look up in the metadata catalogs.
        subsidiary_patterns: ``LIKE`` patterns for the names of the division's legal entities.
        product_search: Search terms for products that may belong to the division.
        exception_search: Search terms for the division product that is sold outside the division.
        exception_product: Substring of that product's name.
        sales_types: Ledger source types that count as sales.
        order_type: Ledger source type of sales orders.
        invoice_type: Ledger source type of the invoices for those orders.
        subcategory: Product subcategory of the division.
        legal_forms: Lowercase legal suffixes to ignore in firm names.
        placeholder_names: Normalized names treated as placeholders rather than real firms during entity resolution.
        case_sensitive: Whether search terms and name patterns are case-sensitive.
    """

    test_name_terms: Sequence[str] = ("TEST", "Dummy", "Ops Testing")
    tier_names: Mapping[str, str] = field(default_factory=TIER_NAMES.copy)
    delivered_stage: str = "Delivered"
    renewal_horizon_days: int = 90
    fallback_order: int = 99
    primary_source: str = "Primary"
    cross_sold_source: str = "Cross-sold"
    sales_funnel_id: str = "7000100"
    no_product: str = "None"
    won_stage: str = "Closed Won"
    won_group: str = "Close / Member"
    won_group_order: int = 13
    profiled_funnels: Sequence[str] | None = None
    property_name: str = "product_type"
    subsidiary_patterns: Sequence[str] = ("%North%West%", "%N/W%", "%NW%")
    product_search: Mapping[str, Sequence[str]] = field(
        default_factory=PRODUCT_SEARCH.copy
    )
    exception_search: Mapping[str, Sequence[str]] = field(
        default_factory=EXCEPTION_SEARCH.copy
    )
    exception_product: str = "Owners Summit"
    sales_types: Sequence[str] = ("SalesOrd", "CashSale")
    order_type: str = "SalesOrd"
    invoice_type: str = "Invoice"
    subcategory: str = "NW Advisory"
    legal_forms: Sequence[str] = ("llc", "inc", "ltd", "co", "corp")
    placeholder_names: Sequence[str] = ("unknown", "none", "n a", "tbd")
    case_sensitive: bool = True


DEFAULT_RULES = Rules()
