-- org_variant_list: statement of the job's result over the harmonised tables.
SELECT org_name_variant, org_id FROM org_aliases
