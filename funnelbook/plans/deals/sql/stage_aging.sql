with ages as (
    select distinct deal_id, pipeline_label, stage_group, (date '2026-01-01' - stage_entered_at::date)::int as days
    from {{ real_deals }}
    join {{ stage_map }} using (stage_id)
    where is_closed = 'false'
)
select
    pipeline_label, stage_group,
    count(*) as deal_count,
    count(*) filter (days > 90) as over_90_days,
    avg(days) as mean_days,
    list(days order by days nulls last)[(count(days) + 1) // 2] as median_days,
    list(days order by days nulls last)[(9 * count(days) + 9) // 10] as p90_days
from ages
group by pipeline_label, stage_group
