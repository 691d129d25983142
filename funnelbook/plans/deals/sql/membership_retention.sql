with covered as (
    select distinct
        company_id,
        unnest(generate_series(membership_start_date, least(renewal_date, date '2025-12-31'), interval 1 day))::date
            as day
    from {{ real_deals }}
    where company_id is not null
),
cohorts as (select company_id, date_trunc('month', min(day))::date as cohort from covered group by all),
calendar as (
    select *, unnest(generate_series(cohort, date '2025-12-31', interval 1 day))::date as day from cohorts
),
days as (
    select
        cohort,
        calendar.day,
        covered.day is not null as is_member,
        lag(is_member, 1, false) over in_order as was_member,
        bool_or(is_member) over (in_order rows between unbounded preceding and 1 preceding) as has_joined
    from calendar
    left join covered on covered.company_id = calendar.company_id and covered.day = calendar.day
    window in_order as (partition by calendar.company_id order by calendar.day)
)
select
    strftime(cohort, '%Y-%m') as cohort_month,
    strftime(day, '%Y-%m') as report_month,
    count(*) filter (day = last_day(day)) as cohort_size,
    count(*) filter (day = last_day(day) and is_member) as member_count,
    count(*) filter (was_member and not is_member) as lapse_count,
    count(*) filter (has_joined and is_member and not was_member) as return_count,
    member_count / cohort_size as retention
from days
group by cohort_month, report_month
