with monthly as (
    select
        product_key, product_name, date_trunc('month', gl_date) as month,
        count(*) as line_count, sum(coalesce(amount, 0))::decimal(29, 2) as total_amount
    from {{ division_sales }}
    where gl_date is not null
    group by all
)
select
    product_key, strftime(month, '%Y-%m') as gl_month, product_name, line_count, total_amount,
    (
        select sum(other.total_amount) from monthly as other
        where other.product_key = this.product_key and other.month between date_trunc('year', this.month) and this.month
    )::decimal(29, 2) as year_to_date,
    (
        select other.total_amount from monthly as other
        where other.product_key = this.product_key and other.month = this.month - interval 1 year
    ) as prior_year_amount
from monthly as this
