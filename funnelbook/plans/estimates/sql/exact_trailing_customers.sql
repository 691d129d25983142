-- The exact numbers that approx_trailing_customers estimates.
with buyers as (
    select distinct subcategory_name as subcategory, date_trunc('month', gl_date) as month, customer_key
    from {{ product_lines }}
    where is_sale and gl_date is not null and customer_key is not null
)
select
    cell.subcategory, strftime(cell.month, '%Y-%m'),
    count(*) filter (buyers.month = cell.month), count(distinct customer_key)
from (select distinct subcategory, month from buyers) as cell
join buyers on buyers.subcategory is not distinct from cell.subcategory
    and buyers.month between cell.month - interval 11 month and cell.month
group by cell.subcategory, cell.month
