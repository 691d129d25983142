with members as (
    select
        detail.*,
        deals.stage_id in (select stage_id from stages where trim(stage_label, ' ') = 'Delivered') as is_delivered
    from {{ deal_details }} as detail
    join deals using (deal_id)
    where detail.member_status is not null
)
select
    membership_tier,
    if(renewal_status = 'Past Due' and is_delivered, 'Past Due - Delivered', renewal_status) as renewal_status,
    count(*) as deal_count,
    sum(contract_value)::decimal(29, 2) as contract_value,
    avg(days_as_member) as mean_days_as_member
from members
group by all
