with clock as (select date '2026-01-01' as as_of_date)
select * from {{ deal_details_as_of }}
