select deal_name, pipeline_id, stage_id, pipeline_label, stage_label
from {{ labelled_full_extract }}
where pipeline_id is not null
order by pipeline_id, deal_name nulls first, stage_id nulls first, pipeline_label nulls first, stage_label nulls first
limit 50
