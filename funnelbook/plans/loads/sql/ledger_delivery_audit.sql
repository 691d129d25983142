with lines as (
    select * exclude (loaded_at), min(loaded_at)::date as first_loaded_on, count(*) - 1 as repeats
    from ledger
    group by all
)
select
    strftime(gl_date, '%Y-%m') as gl_month,
    count(*) as line_count,
    sum(repeats)::bigint as repeated_rows,
    coalesce(sum(amount * repeats), 0)::decimal(29, 2) as repeated_amount,
    count(*) filter (first_loaded_on > last_day(gl_date) + 5) as late_lines,
    list_sort(list(first_loaded_on - gl_date))[(count(*) + 1) // 2]::int as median_lag_days,
    list_sort(list(first_loaded_on - gl_date))[(99 * count(*) + 99) // 100]::int as p99_lag_days
from lines
group by gl_month
