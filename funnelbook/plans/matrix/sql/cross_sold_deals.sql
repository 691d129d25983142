-- Real deals that sold one of the division's offers through the general sales funnel.
select * from {{ real_deals }}
where pipeline_id = '7000100' and is_closed_won = 1 and product_type <> 'None'
