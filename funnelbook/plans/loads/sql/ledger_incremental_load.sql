select
    strftime(gl_date, '%Y-%m') as gl_month,
    count(*) as line_count,
    sum(amount)::decimal(29, 2) as total_amount,
    max(first_loaded_at) as last_loaded_at
from (select * exclude (loaded_at), min(loaded_at) as first_loaded_at from ledger group by all)
group by all
