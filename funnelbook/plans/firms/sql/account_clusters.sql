with recursive ties as (
    select distinct company_id, contact_id from deals where company_id is not null
),
-- Every company starts under its own id and takes over any lower one that a contact of its deals has met.
clusters (company_id, cluster_id) using key (company_id) as (
    select distinct company_id, company_id from ties
    union all
    select company_id, min(least_met)
    from (
        select contact_id, min(cluster_id) as least_met from clusters join ties using (company_id) group by contact_id
    )
    join ties using (contact_id)
    join recurring.clusters as so_far using (company_id)
    where least_met < so_far.cluster_id
    group by company_id
)
select
    company_id,
    cluster_id,
    count(*) over (partition by cluster_id) as cluster_companies,
    (sum(count(*)) over (partition by cluster_id))::bigint as cluster_deals
from clusters
join deals using (company_id)
group by company_id, cluster_id
