select
    strftime(created_at_utc, '%Y-%m') as create_month,
    deal_source,
    count(*) as deal_count,
    count(*) filter (won) as won_count,
    count(*) filter (won and days between 0 and 30) as won_in_30_days,
    count(*) filter (won and days between 0 and 90) as won_in_90_days,
    count(*) filter (won and days between 0 and 180) as won_in_180_days,
    (sum(amount) filter (won))::decimal(29, 2) as won_amount
from (select *, is_closed_won = 1 as won, close_date::date - created_at_utc::date as days from {{ real_deals }})
group by all
