select pipeline_label as deal_type, stage_label, count(distinct deal_id) as deal_count
from raw_deals
join {{ division_stages }} using (stage_id)
where extract_kind = 'full'
group by all
