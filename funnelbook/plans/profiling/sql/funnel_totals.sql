select pipeline_label as deal_type, count(distinct deal_id) as total_deals
from raw_deals
join {{ division_stages }} using (stage_id)
where extract_kind = 'full'
group by all
