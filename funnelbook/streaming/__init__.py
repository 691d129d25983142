"""Live tables that Structured Streaming updates as extracts and ledger loads arrive.

No job sets a watermark, because late records must never be dropped. When restarted with the same ``output``, a job
resumes from its checkpoint without losing or double-counting rows. If ``output`` is set, the result is also available
to other sessions as a catalog view named ``live_...``, which is refreshed after each completed batch.
"""

from funnelbook.streaming.deals import (
    stream_deal_state,
    stream_orphan_monitor,
    stream_stage_crosstab,
)
from funnelbook.streaming.ledger import stream_ledger_daily_totals
from funnelbook.streaming.runner import Pace

__all__ = [
    "Pace",
    "stream_deal_state",
    "stream_ledger_daily_totals",
    "stream_orphan_monitor",
    "stream_stage_crosstab",
]
