with roles as (
    select
        deal_id, amount, is_closed_won is not distinct from 1 as won, is_closed_lost = 1 and not won as lost,
        unnest([owner_name, secondary_owner_name, tertiary_owner_name]) as name, unnest([1, 2, 3]) as role
    from {{ real_deals }}
),
owned as (
    select deal_id, amount, won, lost, lower(trim(name, ' ')) as owner_name, min(role) as role from roles group by all
),
scores as (
    select
        owner_name,
        count(*) as deal_count,
        count(*) filter (role = 1) as lead_count,
        count(*) filter (won) as won_count,
        count(*) filter (lost) as lost_count,
        won_count / nullif(won_count + lost_count, 0) as win_rate,
        coalesce(sum(amount) filter (won), 0)::decimal(29, 2) as won_amount
    from owned
    where owner_name <> ''
    group by owner_name
)
select *, (rank() over (order by won_amount desc))::int as amount_rank from scores
