select
    coalesce(refresh_action, 'removed') as refresh_action,
    if(refresh_action = 'updated', concat_ws(
        ', ',
        if(deals.amount is distinct from refreshed.amount, 'amount', null),
        if(deals.deal_name is distinct from refreshed.deal_name, 'deal_name', null),
        if(deals.deal_type is distinct from refreshed.deal_type, 'deal_type', null),
        if(deals.is_closed_lost is distinct from refreshed.is_closed_lost, 'is_closed_lost', null),
        if(deals.is_closed_won is distinct from refreshed.is_closed_won, 'is_closed_won', null),
        if(deals.pipeline_id is distinct from refreshed.pipeline_id, 'pipeline_id', null),
        if(deals.stage_entered_at is distinct from refreshed.stage_entered_at, 'stage_entered_at', null),
        if(deals.stage_id is distinct from refreshed.stage_id, 'stage_id', null)
    ), null) as changed_columns,
    count(*) as deal_count,
    min(deal_id) as first_deal_id
from deals
full join {{ curated_deal_refresh }} as refreshed using (deal_id)
group by 1, 2
