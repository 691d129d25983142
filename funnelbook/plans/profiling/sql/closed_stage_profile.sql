select distinct is_closed, probability, stage_label from stages where is_closed is not null
