with judged as (
    select
        case
            when deal_name is null then 'unnamed'
            when deal_id not in (select deal_id from {{ real_deals }}) then 'test'
            when stage_id in (select stage_id from {{ stage_map }}) then 'staged'
            when stage_id in (select stage_id from {{ division_stages }}) then 'dropped_stage'
            when stage_id in (select stage_id from stages) then 'other_funnel'
            else 'orphan_stage'
        end as outcome,
        deal_id in (select deal_id from {{ cross_sold_deals }}) as cross_sold,
        amount
    from deals
)
select outcome, cross_sold, count(*) as deal_count, sum(amount)::decimal(29, 2) as total_amount
from judged
group by all
