-- Companies and ledger customers with the cleaned form of their names.
with records as (
    select company_id, null::bigint as customer_key, company_name as name from companies
    union all
    select null, customer_key, customer_name from ledger_customers
)
select
    company_id,
    customer_key,
    nullif(array_to_string(if(words[-1] in ('llc', 'inc', 'ltd', 'co', 'corp'), words[:-2], words), ' '), '')
        as name_key
from (select *, regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+') as words from records)
