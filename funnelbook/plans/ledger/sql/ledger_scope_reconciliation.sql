with flagged as (
    select
        (subsidiary_id in {{ division_subsidiaries }}) is true as in_subsidiary,
        (subcategory_name = 'NW Advisory') is true as in_subcategory,
        contains(product_name, 'Owners Summit') is true as is_exception,
        (is_posting = 1) is true as is_posted,
        (source_type in ('SalesOrd', 'CashSale')) is true as is_sale,
        amount
    from ledger
    left join products using (product_key)
)
select * exclude (amount), count(*) as line_count, sum(amount)::decimal(29, 2) as total_amount
from flagged
group by all
