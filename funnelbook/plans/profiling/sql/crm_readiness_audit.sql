select 'type_' || layer as finding, deal_type as item, null::varchar as sub_item, deal_count as n
from {{ deal_type_counts }}
union all
select 'usage_' || layer, pipeline_id, null, deal_count from {{ funnel_usage }}
union all
select 'won_flag', is_closed_won, null, cnt from {{ won_flag_counts }}
union all
select 'stage_join', if(is_matched, 'matched', 'orphaned'), null, count(*)
from {{ labelled_full_extract }} group by is_matched
union all
select 'mapping', * from {{ type_funnel_mapping }}
union all
select 'mismatch', * from {{ type_funnel_mismatch }}
union all
select 'cell', * from {{ deal_stage_crosstab }}
union all
select 'total', deal_type, null, total_deals from {{ funnel_totals }}
