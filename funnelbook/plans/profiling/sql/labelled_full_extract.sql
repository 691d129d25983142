-- The full extract, once per lookup row of its stage or once without labels.
select raw_deals.*, stages.pipeline_label, stages.stage_label, stages.stage_id is not null as is_matched
from raw_deals
left join stages on stages.stage_id = raw_deals.stage_id
where extract_kind = 'full'
