with open_deals as (
    select distinct
        deal_id, funnel_name, strftime(expected_close_date, '%Y-%m') as month,
        estimated_value, success_fee, deal_probability
    from {{ real_deals }}
    join {{ division_stages }} using (stage_id)
    where is_closed = 'false'
),
levels as (
    select 'month' as total_level, funnel_name as pipeline_label, month as close_month, * from open_deals
    union all
    select 'funnel', funnel_name, null, * from open_deals
    union all
    select 'all', null, null, * from open_deals
)
select
    total_level, pipeline_label, close_month,
    count(*) as deal_count,
    sum(estimated_value)::decimal(29, 2) as estimated_value,
    sum(estimated_value * deal_probability)::decimal(35, 6) as weighted_value,
    sum(success_fee * deal_probability)::decimal(35, 6) as weighted_fee
from levels
group by all
