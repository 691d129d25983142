select layer, pipeline_id, count(*) as deal_count from {{ deal_layers }} where layer <> 'incr' group by all
