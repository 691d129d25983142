select * exclude (is_sale, in_subcategory, is_exception) from {{ product_lines }} where is_sale and in_subcategory
