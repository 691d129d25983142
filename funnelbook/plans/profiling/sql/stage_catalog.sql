select pipeline_label, stage_label, stage_id, display_order, probability, is_closed from {{ division_stages }}
