-- Ledger lines with the product that their key leads to.
select
    ledger.*,
    products.product_key as dim_product_key,
    products.product_code as dim_product_code,
    products.* exclude (product_key, product_code),
    source_type in ('SalesOrd', 'CashSale') as is_sale,
    subcategory_name = 'NW Advisory' as in_subcategory,
    contains(product_name, 'Owners Summit') as is_exception
from ledger
join products on products.product_key = ledger.product_key
