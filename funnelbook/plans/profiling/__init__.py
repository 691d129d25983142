"""CRM profiling: checks that the raw extracts, curated deals and lookup tables can support the matrix report."""

from funnelbook.plans.profiling.attributes import (
    deal_attribute_profile,
    option_value_audit,
)
from funnelbook.plans.profiling.catalogs import (
    closed_stage_profile,
    funnel_catalog,
    property_lookup,
    stage_catalog,
)
from funnelbook.plans.profiling.consistency import (
    layer_reconciliation,
    lost_flag_inference,
)
from funnelbook.plans.profiling.frequencies import (
    deal_sample,
    deal_type_counts,
    funnel_usage,
    won_flag_counts,
)
from funnelbook.plans.profiling.readiness import crm_readiness_audit, run_crm_audit
from funnelbook.plans.profiling.stage_links import (
    deal_stage_crosstab,
    funnel_totals,
    stage_join_audit,
    stage_join_preview,
    type_funnel_mapping,
    type_funnel_mismatch,
)

__all__ = [
    "closed_stage_profile",
    "crm_readiness_audit",
    "deal_attribute_profile",
    "deal_sample",
    "deal_stage_crosstab",
    "deal_type_counts",
    "funnel_catalog",
    "funnel_totals",
    "funnel_usage",
    "layer_reconciliation",
    "lost_flag_inference",
    "option_value_audit",
    "property_lookup",
    "run_crm_audit",
    "stage_catalog",
    "stage_join_audit",
    "stage_join_preview",
    "type_funnel_mapping",
    "type_funnel_mismatch",
    "won_flag_counts",
]
