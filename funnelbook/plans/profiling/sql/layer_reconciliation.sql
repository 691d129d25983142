with raw as (
    select * from raw_deals
    where deal_id is not null
    qualify 1 = row_number() over (
        partition by deal_id
        order by modified_at desc, extracted_at desc, stage_id desc, pipeline_id desc, deal_type desc, is_archived desc
    )
),
compared as (
    select
        coalesce(raw.deal_id, deals.deal_id) as deal_id,
        concat_ws(
            ',',
            if(raw.stage_id is distinct from deals.stage_id, 'stage_id', null),
            if(raw.pipeline_id is distinct from deals.pipeline_id, 'pipeline_id', null),
            if(raw.deal_type is distinct from deals.deal_type, 'deal_type', null)
        ) as unequal,
        case
            when raw.deal_id is null then 'missing_in_raw'
            when raw.is_archived = 'true' then if(deals.deal_id is null, null, 'archived_but_present')
            when deals.deal_id is null then 'missing_in_curated'
            when unequal <> '' then 'differs'
        end as finding,
        raw.stage_id as raw_stage_id,
        deals.stage_id as curated_stage_id
    from raw
    full join deals on deals.deal_id = raw.deal_id
)
select deal_id, finding, if(finding = 'differs', unequal, null) as differing_columns, raw_stage_id, curated_stage_id
from compared
where finding is not null
