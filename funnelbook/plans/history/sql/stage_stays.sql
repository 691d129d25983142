-- Unbroken stays of deals in stages, with the stage that followed each.
with observations as (
    select deal_id, modified_at, max(stage_id) as stage_id
    from raw_deals
    where deal_id is not null and modified_at is not null and stage_id is not null
    group by all
),
entries as (
    select * from observations
    qualify stage_id is distinct from lag(stage_id) over (partition by deal_id order by modified_at)
)
select
    deal_id,
    (row_number() over in_order)::int as stay_number,
    stage_id,
    modified_at as entered_at,
    lead(modified_at) over in_order as left_at,
    lead(stage_id) over in_order as next_stage_id
from entries
window in_order as (partition by deal_id order by modified_at)
