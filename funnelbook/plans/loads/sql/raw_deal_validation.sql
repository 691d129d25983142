select deal_id, stage_id, modified_at, extracted_at, extract_kind, number as amount, flag as is_closed_won, problem
from {{ judged_versions }}
