with states as (
    select deal_id, stage_id, is_archived
    from raw_deals
    where deal_id is not null
    qualify 1 = row_number() over (
        partition by deal_id order by modified_at desc, extracted_at desc, stage_id desc, is_archived desc
    )
)
select pipeline_label, stage_label, count(distinct deal_id) as deal_count
from states
join {{ division_stages }} using (stage_id)
where is_archived is distinct from 'true'
group by all
