SELECT * EXCLUDE (last_change_id) FROM merged_facts
