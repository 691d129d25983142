-- For "predictions" of ledger_subcategory_model: their accuracy, that of the commonest past subcategory of the
-- subsidiary, and how many lines were neither learned from nor scored.
with known as (from ledger join products using (product_key) where subcategory_name is not null),
past as (from known where gl_date < '2025-01-01'),
usual as (select subsidiary_id, mode(subcategory_name) as guess from past group by 1)
select
    avg((predicted_subcategory = known_subcategory)::int),
    (select avg((guess = subcategory_name)::int) from known natural join usual where gl_date >= '2025-01-01'),
    (select count(*) from ledger) - (select count(*) from past) - count(predicted_subcategory)
from predictions
