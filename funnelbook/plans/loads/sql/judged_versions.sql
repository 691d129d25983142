-- Raw versions with their typed amount (number) and won flag (flag), their problem and their place from the latest.
with typed as (
    select
        *,
        trim(amount, ' ') as amount_text,
        lower(trim(is_closed_won, ' ')) as flag_text,
        regexp_full_match(amount_text, '-?[0-9]{1,17}([.][0-9]{1,2})?') as is_number,
        if(is_number, amount_text, null)::decimal(19, 2) as number,
        case flag_text when 'true' then 1 when 'false' then 0 end as flag
    from raw_deals
)
select
    *,
    case
        when deal_id is null then 'no_deal_id'
        when modified_at is null then 'no_modified_at'
        when not exists (select 1 from stages where stages.stage_id = typed.stage_id) then 'unknown_stage'
        when amount_text <> '' and number is null then 'bad_amount'
        when flag_text <> '' and flag is null then 'bad_flag'
    end as problem,
    row_number() over (
        partition by deal_id
        order by modified_at desc, extracted_at desc, stage_id desc, pipeline_id desc, deal_name desc, deal_type desc,
            is_closed_won desc, amount desc, is_archived desc
    ) as place
from typed
