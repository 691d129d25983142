with listing as (
    select customer_code, customer_name, ledger_customers.customer_key, external_id, amount, gl_date
    from {{ posted_division_lines }}
    left join ledger_customers using (customer_code)
)
select * from listing order by gl_date desc nulls last, columns(*) nulls first limit 20
