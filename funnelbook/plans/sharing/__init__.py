"""Publishes the reports for other sessions, and checks what those get to read."""

from funnelbook.plans.sharing.catalog import publish_reports, shared_reporting_catalog

__all__ = ["publish_reports", "shared_reporting_catalog"]
