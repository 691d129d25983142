select * exclude (breakdown, transaction_type_id) from {{ subsidiary_ledger_review }} where breakdown = 'product'
