select property_name, listed_in, object_type, label, field_type, option_value, display_order
from property_catalog
where property_name = 'product_type'
