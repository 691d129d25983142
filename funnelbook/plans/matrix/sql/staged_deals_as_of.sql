-- The staged rows of the matrix as of the date in "clock".
select
    'Primary' as source_pipeline,
    stage.pipeline_label, stage.stage_name, stage.stage_group, stage.stage_group_order, stage.stage_order,
    funnels.display_order as pipeline_order,
    stage.is_closed,
    stage.probability as stage_probability,
    stage.pipeline_id,
    detail.* replace (
        if(renewal_status = 'Past Due' and stage_name = 'Delivered', 'Past Due - Delivered', renewal_status)
            as renewal_status
    )
from {{ deal_details_as_of }} as detail
join deals on deals.deal_id = detail.deal_id
join {{ stage_map }} as stage on stage.stage_id = deals.stage_id
left join funnels on funnels.pipeline_id = stage.pipeline_id
