with found (dimension, by_key, by_code, amount) as (
    select
        'product',
        (select product_key from products where product_key = line.product_key),
        (select list(product_key) from products where product_code = line.product_code),
        amount
    from ledger as line
    union all
    select
        'customer',
        (select customer_key from ledger_customers where customer_key = line.customer_key),
        (select list(customer_key) from ledger_customers where customer_code = line.customer_code),
        amount
    from ledger as line
)
select
    dimension,
    case
        when by_code is null then if(by_key is null, 'neither', 'key_only')
        when by_key is null then 'code_only'
        when by_code = [by_key] then 'agree'
        when list_contains(by_code, by_key) then 'ambiguous'
        else 'conflict'
    end as verdict,
    count(*) as line_count,
    sum(amount)::decimal(29, 2) as total_amount
from found
group by all
