with purchases as (
    select *, count(*) over (partition by product_key) as buyers
    from (select distinct customer_key, product_key from {{ division_sales }} where customer_key is not null)
),
pairs as (
    select
        a.product_key as product_a, b.product_key as product_b,
        count(*) as both_customers, a.buyers as a_customers, b.buyers as b_customers
    from purchases as a
    join purchases as b on a.customer_key = b.customer_key and a.product_key < b.product_key
    group by all
)
select
    *,
    both_customers::double * (select count(distinct customer_key) from purchases) / a_customers / b_customers as lift
from pairs
where both_customers >= 2
