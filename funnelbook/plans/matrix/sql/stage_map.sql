select
    stage.funnel_name as pipeline_label,
    stage.pipeline_id,
    stage.stage_id,
    stage.is_closed,
    stage.probability,
    stage.display_order as stage_order,
    coalesce(rule.display_name, stage.trimmed_label) as stage_name,
    coalesce(rule.stage_group, stage.trimmed_label) as stage_group,
    coalesce(rule.stage_group_order, 99) as stage_group_order
from {{ division_stages }} as stage
left join label_rules as rule on rule.label = stage.trimmed_label and rule.kind = 'stage'
where stage.trimmed_label is not null
    and stage.trimmed_label not in (select label from label_rules where kind = 'excluded')
