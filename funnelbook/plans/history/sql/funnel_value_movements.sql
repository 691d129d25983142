with standings as (
    select
        month, deal_id, stage_id,
        case
            when is_archived = 'true' then 'archived'
            when deal_name is null or regexp_matches(deal_name, 'TEST|Dummy|Ops Testing') then 'not_real'
            when stage_id in (select stage_id from {{ stage_map }} where is_closed = 'false') then 'open'
            when stage_id in (select stage_id from stages where is_closed = 'true' and probability = 0) then 'lost'
            when stage_id in (select stage_id from stages where is_closed = 'true' and probability = 1) then 'won'
            else 'unreported'
        end as standing
    from {{ month_end_versions }}
)
select
    strftime(month, '%Y-%m') as report_month,
    pipeline_label,
    movement,
    deal_id,
    coalesce(opening, 0)::decimal(19, 2) as opening_amount,
    coalesce(closing, 0)::decimal(19, 2) as closing_amount,
    coalesce(earlier.standing, 'new') as standing_before,
    standings.standing as standing_after,
    earlier.stage_id as stage_id_before,
    standings.stage_id as stage_id_after
from {{ deal_movements }}
join standings using (month, deal_id)
left join (select * replace (month + interval 1 month as month) from standings) as earlier using (month, deal_id)
where year(month) in (2024, 2025) and movement <> 'carried'
