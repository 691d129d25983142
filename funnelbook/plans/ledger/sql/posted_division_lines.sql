-- Posted lines of the division's legal entities.
select * from ledger semi join {{ division_subsidiaries }} using (subsidiary_id) where is_posting = 1
