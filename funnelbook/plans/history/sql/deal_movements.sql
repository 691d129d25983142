with states as (from {{ month_end_versions }}),
stock as (
    select distinct month, deal_id, pipeline_label, value
    from states
    join {{ stage_map }} using (stage_id)
    where is_closed = 'false' and is_archived is distinct from 'true'
        and not regexp_matches(deal_name, 'TEST|Dummy|Ops Testing')
),
compared as (
    select month, deal_id, pipeline_label, earlier.value as opening, stock.value as closing
    from (select * replace (month + interval 1 month as month) from stock) as earlier
    full join stock using (month, deal_id, pipeline_label)
)
select
    month, deal_id, pipeline_label, opening, closing,
    case
        when opening is null then 'entered'
        when closing = opening then 'carried'
        when closing <> opening then 'repriced'
        when stage_id in (select stage_id from stages where is_closed = 'true' and probability = 0) then 'lost'
        when stage_id in (select stage_id from stages where is_closed = 'true' and probability = 1) then 'won'
        else 'removed'
    end as movement
from compared
join states using (month, deal_id)
