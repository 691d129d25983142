with latest as (select * from {{ judged_versions }} where deal_id is not null and place = 1),
accepted as (
    select
        deal_id, deal_name, latest.stage_id, pipeline_id, deal_type, number as amount, flag as is_closed_won,
        entered_at as stage_entered_at,
        (latest.stage_id in (select stage_id from stages where is_closed = 'true' and probability = 0))::int
            as is_closed_lost
    from latest
    join {{ stage_stays }} using (deal_id)
    where problem is null and left_at is null
),
merged as (
    select deals.* replace (
        accepted.deal_name as deal_name,
        accepted.stage_id as stage_id,
        accepted.pipeline_id as pipeline_id,
        accepted.deal_type as deal_type,
        accepted.amount as amount,
        accepted.is_closed_won as is_closed_won,
        if(deals.stage_id = accepted.stage_id, deals.stage_entered_at, accepted.stage_entered_at) as stage_entered_at,
        if(deals.stage_id = accepted.stage_id, deals.is_closed_lost, accepted.is_closed_lost) as is_closed_lost
    )
    from deals
    join accepted on accepted.deal_id = deals.deal_id
),
updated as (from merged except from deals),
refreshed as (
    select *, 'updated' as refresh_action from updated
    union all by name
    select *, if(deal_id in (select deal_id from latest where problem is not null), 'held', 'unchanged') refresh_action
    from deals
    anti join updated using (deal_id)
    union all by name
    select *, 'inserted' as refresh_action from accepted anti join deals using (deal_id)
)
select * from refreshed where deal_id not in (select deal_id from latest where is_archived = 'true')
