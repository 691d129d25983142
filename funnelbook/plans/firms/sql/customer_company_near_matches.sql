with company as (from {{ company_keys }}),
unmatched as (from {{ customer_keys }} anti join company using (name_key) where length(name_key) >= 8),
-- One edit in eight or more characters leaves the first three or the last three as they are.
candidates as (
    select customer_key, company_id, unmatched.name_key as a, company.name_key as b
    from unmatched join company on left(unmatched.name_key, 3) = left(company.name_key, 3)
    union
    select customer_key, company_id, unmatched.name_key, company.name_key
    from unmatched join company on right(unmatched.name_key, 3) = right(company.name_key, 3)
)
-- The edits are spelled out because the built-in distance counts bytes, not characters.
select customer_key, company_id, a as customer_name_key, b as company_name_key
from candidates
where abs(length(a) - length(b)) <= 1 and list_bool_or([
    left(a, i - 1) = left(b, i - 1) and (a[i + 1:] = b[i + 1:] or a[i + 1:] = b[i:] or a[i:] = b[i + 1:])
    for i in range(1, length(a) + 2)
])
