-- Ledger customers with their name keys.
select customer_key, name_key from {{ name_keys }} where customer_key is not null
