"""The deal matrix, a grid of deals by funnel and stage group, and its related reports and audits."""

from funnelbook.plans.matrix.audits import matrix_coverage_audit, unmapped_stage_report
from funnelbook.plans.matrix.details import deal_details
from funnelbook.plans.matrix.report import deal_matrix_grid, deal_matrix_report
from funnelbook.plans.matrix.snapshots import deal_matrix_snapshots
from funnelbook.plans.matrix.stages import stage_map
from funnelbook.plans.matrix.view import (
    deal_matrix,
    matrix_cross_sold_deals,
    matrix_placeholders,
    matrix_staged_deals,
    publish_matrix,
)

__all__ = [
    "deal_details",
    "deal_matrix",
    "deal_matrix_grid",
    "deal_matrix_report",
    "deal_matrix_snapshots",
    "matrix_coverage_audit",
    "matrix_cross_sold_deals",
    "matrix_placeholders",
    "matrix_staged_deals",
    "publish_matrix",
    "stage_map",
    "unmapped_stage_report",
]
