with entries as (
    select
        'product' as breakdown, product_name, products.product_code, short_name, null::bigint as transaction_type_id,
        amount, gl_date
    from {{ posted_division_lines }} as line
    left join products on products.product_code = line.product_code
    union all
    select 'transaction_type', null, null, null, transaction_type_id, amount, gl_date from {{ posted_division_lines }}
)
select
    * exclude (amount, gl_date),
    count(*) as line_count,
    sum(amount)::decimal(29, 2) as total_amount,
    min(gl_date) as earliest_date,
    max(gl_date) as latest_date
from entries
group by all
