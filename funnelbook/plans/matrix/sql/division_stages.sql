-- Raw stage rows of the division's funnels, with the funnel's display name.
select stages.*, rule.display_name as funnel_name, trim(stages.stage_label, ' ') as trimmed_label
from stages
join label_rules as rule on rule.label = stages.pipeline_label and rule.kind = 'pipeline'
