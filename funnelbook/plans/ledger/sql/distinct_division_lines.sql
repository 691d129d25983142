-- Each line of the division's subcategory and of its exception product once.
select * from {{ distinct_lines }}
where product_key in (
    select product_key from products where subcategory_name = 'NW Advisory' or contains(product_name, 'Owners Summit')
)
