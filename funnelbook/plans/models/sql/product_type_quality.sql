-- For "predictions" of product_type_model: their accuracy, and that of the commonest past type of the funnel.
with usual as (
    select pipeline_id, mode(product_type) as guess from deals anti join predictions using (deal_id) group by 1
)
select avg((predicted_type = known_type)::int), avg((guess = known_type)::int)
from predictions join deals using (deal_id) left join usual using (pipeline_id)
