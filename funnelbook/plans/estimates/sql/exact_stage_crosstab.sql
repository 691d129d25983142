-- The exact numbers that approx_stage_crosstab estimates.
select if(grouping(stage_label) = 1, 'funnel', 'cell'), pipeline_label, stage_label, count(distinct deal_id)
from raw_deals join {{ division_stages }} using (stage_id)
where deal_id is not null
group by pipeline_label, rollup (stage_label)
