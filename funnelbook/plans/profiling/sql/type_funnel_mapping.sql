select deal_type, pipeline_label, count(*) as cnt
from {{ labelled_full_extract }}
where deal_type is not null
group by all
