with used as (
    select property_name, option_value, count(*) as deal_count
    from (
        unpivot (
            select product_type, deal_type, deal_source, vertical, deal_size, member_status, membership_tier from deals
        ) on columns(*) into name property_name value option_value
    )
    group by all
),
listed as (
    select distinct property_name, option_value, true as is_listed
    from property_catalog
    where listed_in = 'field_options' and option_value is not null and property_name in (
        'product_type', 'deal_type', 'deal_source', 'vertical', 'deal_size', 'member_status', 'membership_tier'
    )
)
select
    property_name,
    option_value,
    case when is_listed is null then 'unlisted' when used.deal_count is null then 'unused' else 'listed' end as verdict,
    coalesce(used.deal_count, 0) as deal_count
from used
full join listed using (property_name, option_value)
