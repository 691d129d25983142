select
    count(*) as total_deals,
    sum((not is_matched)::int)::bigint as orphaned_stages,
    sum(is_matched::int)::bigint as matched_stages
from {{ labelled_full_extract }}
