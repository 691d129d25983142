select distinct pipeline_id, pipeline_label from stages
