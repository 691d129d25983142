with links (link) as (
    values ('deals.stage_id'), ('deals.contact_id'), ('deals.company_id'), ('ledger.product_code'),
        ('ledger.product_key'), ('ledger.customer_code'), ('ledger.customer_key'), ('ledger.subsidiary_id')
),
fact_rows (link, is_null, matches) as (
    select 'deals.stage_id', stage_id is null, (select count(*) from stages where stage_id = fact.stage_id)
    from deals as fact
    union all
    select 'deals.contact_id', contact_id is null, (select count(*) from contacts where contact_id = fact.contact_id)
    from deals as fact
    union all
    select 'deals.company_id', company_id is null, (select count(*) from companies where company_id = fact.company_id)
    from deals as fact
    union all
    select 'ledger.product_code', product_code is null,
        (select count(*) from products where product_code = fact.product_code)
    from ledger as fact
    union all
    select 'ledger.product_key', product_key is null,
        (select count(*) from products where product_key = fact.product_key)
    from ledger as fact
    union all
    select 'ledger.customer_code', customer_code is null,
        (select count(*) from ledger_customers where customer_code = fact.customer_code)
    from ledger as fact
    union all
    select 'ledger.customer_key', customer_key is null,
        (select count(*) from ledger_customers where customer_key = fact.customer_key)
    from ledger as fact
    union all
    select 'ledger.subsidiary_id', subsidiary_id is null,
        (select count(*) from subsidiaries where subsidiary_id = fact.subsidiary_id)
    from ledger as fact
)
select
    link,
    count(matches) as fact_rows,
    count(*) filter (is_null) as null_rows,
    count(*) filter (not is_null and matches = 0) as orphan_rows,
    count(*) filter (matches = 1) as single_rows,
    count(*) filter (matches > 1) as multiple_rows,
    coalesce(sum(if(matches = 0, 1, matches)), 0)::bigint as joined_rows
from links
left join fact_rows using (link)
group by link
