select month, deal_id, deal_name, stage_id, is_archived, coalesce(number, 0) as value
from generate_series(date '2023-12-01', date '2025-12-01', interval 1 month) as months (month)
join {{ judged_versions }} on modified_at < month + interval 1 month
where deal_id is not null
qualify 1 = row_number() over (partition by month, deal_id order by place)
