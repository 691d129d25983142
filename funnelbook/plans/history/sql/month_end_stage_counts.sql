with month_ends as (
    select last_day(month) as month_end
    from generate_series(date '2024-01-01', date '2025-12-01', interval 1 month) as months (month)
),
states as (
    select month_end, stage_id, is_archived
    from month_ends
    join raw_deals on modified_at::date <= month_end
    where deal_id is not null
    qualify 1 = row_number() over (
        partition by month_end, deal_id order by modified_at desc, extracted_at desc, stage_id desc, is_archived desc
    )
)
select month_end, stage_id, count(*) as deal_count from states where is_archived is distinct from 'true' group by all
