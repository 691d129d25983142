-- For "predictions" of sales_forecast: their summed error, that of the mean past month, and how many actuals are wrong.
with monthly as (
    select subsidiary_id, strftime(gl_date, '%Y-%m') as gl_month, sum(amount) as sold
    from ledger where source_type in ('SalesOrd', 'CashSale') group by all
),
past as (select subsidiary_id, sum(sold) / 30 as mean from monthly where gl_month < '2025-07' group by 1)
select
    sum(abs(actual_amount - forecast_amount)), sum(abs(actual_amount - mean)),
    count(*) filter (actual_amount <> coalesce(sold, 0))
from predictions join past using (subsidiary_id) left join monthly using (subsidiary_id, gl_month)
