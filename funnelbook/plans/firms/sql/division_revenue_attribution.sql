with sales as (
    select line_id, gl_date, customer_key, product_key, amount, company_id, row_number() over () as sale
    from {{ distinct_division_lines }}
    left join {{ customer_company_links }} using (customer_key)
    where source_type in ('SalesOrd', 'CashSale')
),
wins as (select * from {{ real_deals }} where is_closed_won = 1)
select
    sales.* exclude (sale), deal_id, product_type, owner_id, deal_source,
    case when sales.company_id is null then 'no_company' when deal_id is null then 'no_deal' else 'credited' end
        as attribution
from sales
left join wins on wins.company_id = sales.company_id and close_date::date <= gl_date
qualify 1 = row_number() over (partition by sale order by close_date desc, deal_id)
