select * exclude (product_key)
from products
where regexp_matches(
    product_name, 'Acquirer|Divestment|OCL|Owners|Advisory|Fitness|Appraisal|Funding Plan|Partner Exit'
) or regexp_matches(short_name, 'NW|Acq|Div')
