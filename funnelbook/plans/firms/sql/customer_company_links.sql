select
    customer_key, name_key, count(company_id) as match_count, if(match_count = 1, min(company_id), null) as company_id
from {{ customer_keys }}
left join {{ company_keys }} using (name_key)
group by customer_key, name_key
