select
    'Primary' as source_pipeline, pipeline_label, stage_name, stage_group, stage_group_order, stage_order,
    display_order as pipeline_order, max(is_closed) as is_closed, max(probability) as stage_probability, pipeline_id
from {{ stage_map }}
left join funnels using (pipeline_id)
group by all
-- Adds no row, only the deal columns with their types.
union all by name
select * from {{ deal_details }} where false
