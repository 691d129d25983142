with entries as (
    select pipeline_label, pipeline_order, stage_group, stage_group_order, deal_id from {{ deal_matrix }}
),
report_rows as (
    select pipeline_label, row_number() over (order by min(pipeline_order) nulls first, pipeline_label) as position
    from entries group by pipeline_label
),
report_columns as (
    select stage_group, row_number() over (order by min(stage_group_order), stage_group) as position
    from entries group by stage_group
),
grid as (
    select pipeline_label, position, unnest((select list(stage_group) from report_columns)) as stage_group
    from report_rows
)
select
    pipeline_label, stage_group,
    grid.position::int as row_position,
    report_columns.position::int as column_position,
    count(distinct deal_id) as deal_count
from grid
join report_columns using (stage_group)
left join entries using (pipeline_label, stage_group)
group by all
