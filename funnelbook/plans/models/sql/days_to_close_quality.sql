-- For "predictions" of days_to_close_model: their mean error, and that of always predicting the past median.
with past as (
    select close_date::date - created_at_utc::date as days
    from deals where is_closed_won = 1 and created_at_utc < '2025-01-01' and days >= 0
)
select avg(abs(actual_days - predicted_days)), avg(abs(actual_days - (select median(days) from past)))
from predictions
