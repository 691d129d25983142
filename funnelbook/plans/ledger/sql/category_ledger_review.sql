with lines as (from {{ product_lines }}),
entries as (
    select
        'product' as breakdown, product_name, dim_product_code as product_code, subcategory_name, class_name,
        amount, gl_date
    from lines where is_sale and in_subcategory
    union all by name
    select 'exception' as breakdown, product_name, subcategory_name, class_name, amount, gl_date
    from lines where is_sale and is_exception
    union all by name
    select 'posting' as breakdown, product_name, source_type, is_posting, amount, gl_date
    from lines where in_subcategory
)
select
    * exclude (amount, gl_date),
    count(*) as line_count,
    sum(amount)::decimal(29, 2) as total_amount,
    min(gl_date) as earliest,
    max(gl_date) as latest
from entries
group by all
