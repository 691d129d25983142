with candidates as (
    select
        *,
        (select product_key from products where product_key = line.product_key) as product_by_key,
        (select list(product_key) from products where product_code = line.product_code) as products_by_code,
        (select customer_key from ledger_customers where customer_key = line.customer_key) as customer_by_key,
        (select list(customer_key) from ledger_customers where customer_code = line.customer_code) as customers_by_code
    from {{ distinct_lines }} as line
),
linked as (
    select
        *,
        case
            when product_by_key is not null then 'key'
            when len(products_by_code) = 1 then 'code'
            when len(products_by_code) > 1 then 'ambiguous'
            when product_key is null and product_code is null then 'absent'
            else 'unknown'
        end as product_link,
        case
            when customer_by_key is not null then 'key'
            when len(customers_by_code) = 1 then 'code'
            when len(customers_by_code) > 1 then 'ambiguous'
            when customer_key is null and customer_code is null then 'absent'
            else 'unknown'
        end as customer_link,
        if(product_link = 'code', products_by_code[1], product_by_key) as found_product,
        if(customer_link = 'code', customers_by_code[1], customer_by_key) as found_customer
    from candidates
)
select
    line_id, gl_date, amount, subsidiary_id, source_type, is_posting,
    product_link, products.product_key, product_name, subcategory_name,
    customer_link, ledger_customers.customer_key, customer_name,
    (subsidiary_id in {{ division_subsidiaries }}) is true as in_subsidiary,
    (subcategory_name = 'NW Advisory') is true as in_subcategory,
    contains(product_name, 'Owners Summit') is true as is_exception
from linked
left join products on products.product_key = found_product
left join ledger_customers on ledger_customers.customer_key = found_customer
