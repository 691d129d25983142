-- Sales of the division's subcategory and of its exception product.
select * from {{ product_lines }} where is_sale and (in_subcategory or is_exception)
