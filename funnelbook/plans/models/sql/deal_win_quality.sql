-- For "predictions" of deal_win_model: the area under the ROC curve, and how many scores are not probabilities.
with ranked as (
    select outcome, rank() over (order by win_probability) as place from predictions where outcome is not null
)
select
    (avg(place) filter (outcome = 1) - (sum(outcome) + 1) / 2) / sum(1 - outcome),
    (select count(*) from predictions where (win_probability between 0 and 1) is not true)
from ranked
