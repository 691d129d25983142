select * from {{ type_funnel_mapping }} where deal_type <> pipeline_label
