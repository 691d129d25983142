"""Predictive models. Each trains only on rows before a cutoff date and returns actuals alongside its predictions."""

from funnelbook.plans.models.deals import days_to_close_model, deal_win_model
from funnelbook.plans.models.forecast import sales_forecast
from funnelbook.plans.models.labels import ledger_subcategory_model, product_type_model

__all__ = [
    "days_to_close_model",
    "deal_win_model",
    "ledger_subcategory_model",
    "product_type_model",
    "sales_forecast",
]
