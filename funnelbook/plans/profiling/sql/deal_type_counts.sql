select layer, deal_type, count(*) as deal_count
from {{ deal_layers }}
where deal_type is not null
group by all
