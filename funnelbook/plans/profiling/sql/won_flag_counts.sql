select is_closed_won, count(*) as cnt from raw_deals where extract_kind = 'full' group by all
