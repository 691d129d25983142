"""Jobs that load deliveries into tables. Each is safe to rerun against the same output, even after a failure."""

from funnelbook.plans.loads.deals import deal_extract_upsert
from funnelbook.plans.loads.ledger import ledger_delivery_audit, ledger_incremental_load
from funnelbook.plans.loads.refresh import curated_deal_refresh, deal_refresh_preview
from funnelbook.plans.loads.validation import raw_deal_validation

__all__ = [
    "curated_deal_refresh",
    "deal_extract_upsert",
    "deal_refresh_preview",
    "ledger_delivery_audit",
    "ledger_incremental_load",
    "raw_deal_validation",
]
