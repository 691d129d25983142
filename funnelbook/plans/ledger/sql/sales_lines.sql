-- The whole group's sales, posted or not.
select * from ledger where source_type in ('SalesOrd', 'CashSale')
