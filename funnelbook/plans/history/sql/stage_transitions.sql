select
    stage_id as from_stage_id,
    next_stage_id as to_stage_id,
    count(*) as move_count,
    count(distinct deal_id) as deal_count,
    count(*) / sum(count(*)) over (partition by stage_id) as move_share,
    avg(left_at::date - entered_at::date) as mean_days
from {{ stage_stays }}
where next_stage_id is not null
group by stage_id, next_stage_id
