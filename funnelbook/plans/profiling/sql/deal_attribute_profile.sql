with cells as (
    select
        layer,
        unnest(['deal_id', 'deal_name', 'stage_id', 'pipeline_id', 'deal_type', 'is_closed_won']) as column_name,
        unnest([deal_id::varchar, deal_name, stage_id, pipeline_id, deal_type, is_closed_won]) as value
    from {{ deal_layers }}
),
commonest as (
    select layer, column_name, value as top_value, count(*) as top_count
    from cells
    where value is not null
    group by layer, column_name, value
    qualify 1 = row_number() over (partition by layer, column_name order by top_count desc, value)
)
select
    layer,
    column_name,
    count(*) as row_count,
    count(*) - count(value) as null_count,
    count(*) filter (trim(value, ' ') = '') as blank_count,
    count(distinct value) as distinct_count,
    top_value,
    coalesce(top_count, 0) as top_count
from cells
left join commonest using (layer, column_name)
group by all
