select
    strftime(month, '%Y-%m') as report_month,
    pipeline_label,
    movement,
    count(*) as deal_count,
    coalesce(sum(opening), 0)::decimal(29, 2) as opening_amount,
    coalesce(sum(closing), 0)::decimal(29, 2) as closing_amount
from {{ deal_movements }}
where year(month) in (2024, 2025)
group by 1, 2, 3
