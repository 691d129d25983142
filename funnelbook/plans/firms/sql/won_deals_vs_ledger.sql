with won as (
    select name_key, count(*) as n, sum(amount) as amount
    from {{ real_deals }} join {{ company_keys }} using (company_id)
    where is_closed_won = 1 and name_key is not null
    group by name_key
),
sold as (
    select name_key, count(*) as n, sum(amount) as amount
    from {{ sales_lines }} join {{ customer_keys }} using (customer_key)
    where name_key is not null
    group by name_key
)
select
    name_key,
    coalesce(won.n, 0) as won_count,
    coalesce(won.amount, 0)::decimal(29, 2) as won_amount,
    coalesce(sold.n, 0) as sale_count,
    coalesce(sold.amount, 0)::decimal(29, 2) as sale_amount,
    (won_amount - sale_amount)::decimal(29, 2) as difference
from won
full join sold using (name_key)
