select * exclude (breakdown, source_type, is_posting) from {{ category_ledger_review }} where breakdown = 'product'
