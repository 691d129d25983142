with wins as (
    select deal_id, close_date::date as closed_on, name_key
    from {{ real_deals }} left join {{ company_keys }} using (company_id)
    where is_closed_won = 1 and close_date is not null
),
sold as (select distinct name_key, gl_date from {{ sales_lines }} join {{ customer_keys }} using (customer_key))
select deal_id, closed_on, min(gl_date) as first_sale_date, (min(gl_date) - closed_on)::int as days_to_sale
from wins
left join sold on sold.name_key = wins.name_key and gl_date between closed_on and closed_on + 90
group by deal_id, closed_on
