select
    deal_id, stage_id, pipeline_id, deal_name, is_archived, modified_at,
    min(extracted_at) over (partition by deal_id) as first_extracted_at,
    count(*) over (partition by deal_id) as delivery_count
from raw_deals
where deal_id is not null
qualify 1 = row_number() over (
    partition by deal_id
    order by modified_at desc, extracted_at desc, stage_id desc, pipeline_id desc, deal_name desc, is_archived desc
)
