with filled as (
    select 'deal_matrix' as result_name, count(*) as row_count, count(columns(*)) from {{ deal_matrix }}
    union all by name
    select 'category_sales_lines' as result_name, count(*) as row_count, count(columns(*))
    from {{ category_sales_lines }}
    union all by name
    select 'subsidiary_catalog' as result_name, count(*) as row_count, count(columns(*)) from {{ subsidiary_catalog }}
    union all by name
    select 'property_lookup' as result_name, count(*) as row_count, count(columns(*)) from {{ property_lookup }}
)
select result_name, column_name, row_count, row_count - filled_count as null_count
from (unpivot filled on columns(* exclude (result_name, row_count)) into name column_name value filled_count)
