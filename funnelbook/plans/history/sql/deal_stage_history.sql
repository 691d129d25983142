select
    * exclude (next_stage_id),
    (coalesce(left_at::date, date '2026-01-01') - entered_at::date)::int as days_in_stage
from {{ stage_stays }}
