-- The cross-sold rows of the matrix as of the date in "clock".
select
    'Cross-sold' as source_pipeline, product_type as pipeline_label, 'Closed Won' as stage_name,
    'Close / Member' as stage_group, 13 as stage_group_order, 99 as stage_order, 99 as pipeline_order,
    'true' as is_closed, 1::float as stage_probability, '7000100' as pipeline_id, *
from {{ deal_details_as_of }}
where deal_id in (select deal_id from {{ cross_sold_deals }})
