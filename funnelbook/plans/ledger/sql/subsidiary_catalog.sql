select subsidiary_id, subsidiary_name from subsidiaries
