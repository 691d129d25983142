-- Each ledger line once, however often it was delivered.
select distinct * exclude (loaded_at) from ledger
