select product_name, source_type, is_posting, line_count, total_amount
from {{ category_ledger_review }}
where breakdown = 'posting'
