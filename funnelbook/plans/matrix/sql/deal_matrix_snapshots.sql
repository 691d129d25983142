with january as (
    with clock as (select date '2026-01-01' as as_of_date)
    select (select as_of_date from clock) as as_of_date, * from {{ matrix_as_of }}
),
february as (
    with clock as (select date '2026-02-01' as as_of_date)
    select (select as_of_date from clock) as as_of_date, * from {{ matrix_as_of }}
)
select
    as_of_date, source_pipeline, renewal_status,
    count(*) as row_count,
    count(distinct deal_id) as deal_count,
    sum(days_in_current_stage)::bigint as total_days_in_stage,
    sum(expected_weighted_value)::decimal(35, 6) as weighted_value
from (from january union all from february)
group by all
