SELECT DISTINCT *
FROM fact_changes
WHERE op = 'I'
