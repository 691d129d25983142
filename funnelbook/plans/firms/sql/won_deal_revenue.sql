with wins as (
    select
        deal_id, company_id, close_date::date as closed_on, amount as won_amount,
        1 = row_number() over (partition by company_id, close_date::date order by close_date desc, deal_id) as leads
    from {{ real_deals }}
    where is_closed_won = 1
),
booked as (
    select
        wins.*,
        count(attribution) as sale_count,
        coalesce(sum(amount), 0)::decimal(29, 2) as booked_amount,
        coalesce(sum(amount) filter (gl_date - closed_on <= 90), 0)::decimal(29, 2) as early_amount
    from wins
    left join {{ division_revenue_attribution }} using (deal_id)
    group by all
)
select
    deal_id, company_id, closed_on,
    (
        select min(closed_on) from wins
        where booked.leads and wins.company_id = booked.company_id and wins.closed_on > booked.closed_on
    ) as superseded_on,
    won_amount, sale_count, booked_amount, early_amount,
    case
        when sale_count > 0 then 'booked'
        when company_id is null then 'no_company'
        when closed_on is null then 'no_close_date'
        when not leads then 'outranked'
        when company_id in (select company_id from {{ customer_company_links }}) then 'no_sale'
        else 'no_customer'
    end as outcome
from booked
