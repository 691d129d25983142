select deal_id, deal_name, stage_id, pipeline_id, deal_type, is_closed_won, amount, modified_at, extracted_at
from raw_deals
where deal_id is not null
qualify is_archived is distinct from 'true' and 1 = row_number() over (
    partition by deal_id
    order by modified_at desc, extracted_at desc, stage_id desc, pipeline_id desc, deal_name desc, deal_type desc,
        is_closed_won desc, amount desc, is_archived desc
)
