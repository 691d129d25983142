with listing as (
    select
        gl_date, description, line_description, amount, customer_code, product_code, subsidiary_id,
        transaction_type_id, status, is_posting
    from ledger
    semi join {{ division_subsidiaries }} using (subsidiary_id)
)
select * from listing order by gl_date desc nulls last, columns(*) nulls first limit 100
