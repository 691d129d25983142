-- Deal details as of the one date in the relation "clock", which the including statement defines.
select
    deal_id, deal_name, amount, close_date, expected_close_date,
    created_at_utc as create_date,
    created_at_local,
    strftime(created_at_utc, '%Y-%m') as create_month,
    year(created_at_utc)::int as create_year,
    owner_id, owner_name, secondary_owner_name, tertiary_owner_name, is_closed_won, is_closed_lost, product_type,
    company_id, contact_id, deal_source, vertical, sub_vertical,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') as client_name,
    company_name, deal_size, contract_value, estimated_value, deal_probability, success_fee,
    stage_entered_at as stage_entry_date,
    (today - stage_entered_at::date)::int as days_in_current_stage,
    (estimated_value * deal_probability)::decimal(25, 6) as expected_weighted_value,
    (success_fee * deal_probability)::decimal(25, 6) as expected_fee_revenue,
    member_status,
    coalesce(tier.name, deal.membership_tier) as membership_tier,
    membership_start_date,
    renewal_date,
    (renewal_date - today)::int as days_until_renewal,
    case
        when renewal_date is null then 'No Renewal Date'
        when renewal_date < today then 'Past Due'
        when renewal_date <= today + 90 then 'Within 90 Days'
        else 'Active'
    end as renewal_status,
    (today - membership_start_date)::int as days_as_member
from (select *, (select as_of_date from clock) as today from {{ real_deals }}) as deal
left join contacts using (contact_id)
left join companies using (company_id)
left join (
    values ('Standard', 'Full Member'), ('Premium', 'Renewal - No Hours'), ('VIP', 'Renewal + Advisory Hours')
) as tier (code, name) on tier.code = deal.membership_tier
