-- The ordered amounts of each group, in which approx_amount_quantiles estimates positions.
select (subsidiary_id, source_type), list(amount order by amount)
from ledger where amount is not null group by 1
