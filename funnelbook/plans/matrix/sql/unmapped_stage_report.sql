with unmapped as (
    select distinct
        stage_id,
        funnel_name,
        trimmed_label,
        trimmed_label in (select stage_group from label_rules where kind = 'stage') as names_a_group
    from {{ division_stages }}
    where trimmed_label is not null
        and trimmed_label not in (select label from label_rules where kind in ('stage', 'excluded'))
)
select
    funnel_name as pipeline_label, trimmed_label as stage_label, names_a_group,
    count(deal_id) as deal_count, sum(amount)::decimal(29, 2) as total_amount
from unmapped
left join deals using (stage_id)
group by all
