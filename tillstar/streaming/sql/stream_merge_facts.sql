SELECT * FROM merged_facts
