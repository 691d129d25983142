select
    owner_id,
    (row_number() over (partition by owner_id order by stage_entered_at::date, deal_id))::int as list_position,
    deal_id,
    deal_name,
    company_name,
    (date '2026-01-01' - stage_entered_at::date)::int as days_in_current_stage,
    (estimated_value * deal_probability)::decimal(25, 6) as expected_weighted_value
from {{ real_deals }}
left join companies using (company_id)
where stage_entered_at is not null
    and stage_id in (select stage_id from {{ division_stages }} where is_closed = 'false')
qualify list_position <= 10
