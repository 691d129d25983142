with latest as (
    from raw_deals
    qualify row_number() over (
        partition by deal_id
        order by modified_at desc nulls last, extracted_at desc, deal_name desc nulls last, is_archived desc nulls last
    ) = 1
),
counted as (
    from latest where is_archived is distinct from 'true' and not regexp_matches(deal_name, 'TEST|Dummy|Ops Testing')
),
stays as (from {{ stage_stays }} where deal_id in (select deal_id from counted)),
closed as (select * from stages where is_closed = 'true'),
endings as (
    select
        deal_id,
        case
            when stage_id in (select stage_id from closed where probability = 1) then 1
            when stage_id in (select stage_id from closed where probability = 0) then 0
        end as won
    from stays
    where left_at is null
)
select
    pipeline_label, stage_group,
    count(deal_id) as deals_reached,
    count(*) filter (won = 1) as deals_won,
    count(*) filter (won = 0) as deals_lost,
    avg(won) as win_rate
from (select distinct deal_id, pipeline_label, stage_group from {{ stage_map }} left join stays using (stage_id))
left join endings using (deal_id)
group by all
