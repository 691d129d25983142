with listing as (
    select gl_date, amount, customer_code, customer_name, product_name, source_type
    from {{ category_sales_lines }}
    left join ledger_customers using (customer_code)
)
select * from listing order by gl_date desc nulls last, columns(*) nulls first limit 20
