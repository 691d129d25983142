-- The whole matrix as of the date in "clock".
select * from {{ staged_deals_as_of }}
union all
select * from {{ matrix_placeholders }}
union all
select * from {{ cross_sold_deals_as_of }}
