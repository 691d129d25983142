with hits as (
    select product_code, product_name
    from products
    where regexp_matches(product_name, 'Owners Summit|OWS') or contains(product_code, 'OWS')
),
listing as (
    select gl_date, description, line_description, amount, product_code, product_name, subsidiary_id, subsidiary_name
    from ledger
    join hits using (product_code)
    left join subsidiaries using (subsidiary_id)
    where is_posting = 1
)
select * from listing order by gl_date desc nulls last, columns(*) nulls first limit 50
