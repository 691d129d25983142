"""General ledger reports: the division's bookings by legal entity and by product, and referential integrity audits."""

from funnelbook.plans.ledger.audits import (
    join_integrity_audit,
    ledger_join_path_audit,
    ledger_scope_reconciliation,
)
from funnelbook.plans.ledger.billing import (
    backlog_aging,
    order_billing_backlog,
    run_order_billing,
)
from funnelbook.plans.ledger.category import (
    category_customer_lines,
    category_ledger_review,
    category_product_summary,
    category_sales_lines,
    customer_key_probe,
    exception_product_summary,
    posting_breakdown,
    run_category_review,
)
from funnelbook.plans.ledger.conformed import conformed_ledger
from funnelbook.plans.ledger.sales import (
    customer_concentration,
    division_monthly_sales,
    product_cross_sell_pairs,
)
from funnelbook.plans.ledger.subsidiary import (
    exception_product_lines,
    product_search,
    run_subsidiary_review,
    subsidiary_catalog,
    subsidiary_customer_lines,
    subsidiary_ledger_review,
    subsidiary_product_summary,
    subsidiary_recent_lines,
    transaction_type_summary,
)

__all__ = [
    "backlog_aging",
    "category_customer_lines",
    "category_ledger_review",
    "category_product_summary",
    "category_sales_lines",
    "conformed_ledger",
    "customer_concentration",
    "customer_key_probe",
    "division_monthly_sales",
    "exception_product_lines",
    "exception_product_summary",
    "join_integrity_audit",
    "ledger_join_path_audit",
    "ledger_scope_reconciliation",
    "order_billing_backlog",
    "posting_breakdown",
    "product_cross_sell_pairs",
    "product_search",
    "run_category_review",
    "run_order_billing",
    "run_subsidiary_review",
    "subsidiary_catalog",
    "subsidiary_customer_lines",
    "subsidiary_ledger_review",
    "subsidiary_product_summary",
    "subsidiary_recent_lines",
    "transaction_type_summary",
]
