select product_name, subcategory_name, class_name, line_count, total_amount
from {{ category_ledger_review }}
where breakdown = 'exception'
