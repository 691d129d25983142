with routes as (
    select deal_id, close_date, amount, funnel_name as offer, true as is_own
    from {{ real_deals }}
    join {{ division_stages }} using (stage_id)
    where is_closed_won = 1
    union all
    select deal_id, close_date, amount, product_type, false from {{ cross_sold_deals }}
),
wins as (
    select deal_id, close_date, amount, offer, bool_or(is_own) as own, bool_or(not is_own) as cross_sold
    from routes
    group by all
)
select
    offer,
    year(close_date)::int as close_year,
    count(*) filter (own) as own_wins,
    count(*) filter (cross_sold) as cross_sold_wins,
    count(*) as distinct_wins,
    sum(amount)::decimal(29, 2) as won_amount
from wins
group by all
