with closed as (select * from stages where is_closed = 'true'),
inferences as (
    select
        case
            when stage_id in (select stage_id from closed where probability = 0) then 'lost'
            when stage_id in (select stage_id from closed where probability = 1) then 'won'
            when stage_id in (select stage_id from closed) then 'closed_other'
            when stage_id in (select stage_id from stages) then 'open'
            else 'unknown'
        end as inferred,
        is_closed_won,
        is_closed_lost
    from deals
)
select *, count(*) as deal_count from inferences group by all
