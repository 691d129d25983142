with movements as materialized {{ deal_movements }},
fates as (
    select
        stock.month, stock.pipeline_label, stock.deal_id, stock.closing as value,
        coalesce(arg_min(leaving.movement, leaving.month), 'undecided') as fate,
        min(leaving.month) as left_in
    from movements as stock
    left join (from movements where closing is null) as leaving
        on leaving.deal_id = stock.deal_id and leaving.pipeline_label = stock.pipeline_label
        and leaving.month > stock.month
    where stock.closing is not null and year(stock.month) in (2024, 2025)
    group by all
)
select
    strftime(month, '%Y-%m') as report_month,
    pipeline_label,
    count(*) as deal_count,
    sum(value)::decimal(29, 2) as open_amount,
    coalesce(sum(value) filter (fate = 'won'), 0)::decimal(29, 2) as won_amount,
    coalesce(sum(value) filter (fate = 'lost'), 0)::decimal(29, 2) as lost_amount,
    coalesce(sum(value) filter (fate = 'removed'), 0)::decimal(29, 2) as removed_amount,
    coalesce(sum(value) filter (fate = 'undecided'), 0)::decimal(29, 2) as undecided_amount,
    case when month <= date '2025-09-01' then
        coalesce(sum(value) filter (fate = 'won' and left_in <= month + interval 3 month), 0)::decimal(29, 2)
    end as won_soon_amount,
    won_soon_amount::double / nullif(open_amount, 0)::double as won_soon_share
from fates
group by month, pipeline_label
