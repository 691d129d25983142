select
    concat_ws(
        ',',
        if(grouping(create_year) = 0, 'create_year', null),
        if(grouping(vertical) = 0, 'vertical', null),
        if(grouping(deal_source) = 0, 'deal_source', null),
        if(grouping(deal_size) = 0, 'deal_size', null)
    ) as grouped_by,
    create_year, vertical, deal_source, deal_size,
    count(*) as deal_count,
    count(*) filter (is_closed_won = 1) as won_count,
    sum(amount)::decimal(29, 2) as total_amount,
    sum(estimated_value * deal_probability)::decimal(35, 6) as weighted_value
from (select *, year(created_at_utc)::int as create_year from {{ real_deals }})
group by cube (create_year, vertical, deal_source, deal_size)
having count(*) > 0
