select transaction_type_id, line_count, total_amount
from {{ subsidiary_ledger_review }}
where breakdown = 'transaction_type'
