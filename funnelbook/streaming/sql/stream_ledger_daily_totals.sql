select gl_date, subsidiary_id, count(*) as line_count, sum(amount)::decimal(29, 2) as total_amount
from (select distinct * exclude (loaded_at) from {{ posted_division_lines }})
group by all
