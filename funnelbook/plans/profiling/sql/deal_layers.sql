-- The attributes that the extracts and the curated deals share, by layer.
select extract_kind as layer, deal_id, deal_name, stage_id, pipeline_id, deal_type, is_closed_won
from raw_deals where extract_kind in ('full', 'incr')
union all
select 'curated', deal_id, deal_name, stage_id, pipeline_id, deal_type, is_closed_won::varchar from deals
