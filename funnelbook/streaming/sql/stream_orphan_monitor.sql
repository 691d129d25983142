select
    extracted_at::date as extract_date,
    extract_kind,
    count(*) as row_count,
    count(*) filter (known.stage_id is null) as orphan_count,
    orphan_count / row_count as orphan_share
from raw_deals
left join (select distinct stage_id from stages) as known on known.stage_id = raw_deals.stage_id
group by extract_date, extract_kind
