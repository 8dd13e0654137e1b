-- ambiguous_org_variants: statement of the job's result over the harmonised tables.
SELECT org_name_variant, array_to_string(list_sort(list(DISTINCT org_id)), ',') AS org_ids
FROM org_aliases WHERE org_name_variant IS NOT NULL AND org_id IS NOT NULL GROUP BY org_name_variant HAVING count(DISTINCT org_id) >= 2
