-- canonical_code_lists: statement of the job's result over the harmonised tables.
SELECT column_name, raw, array_to_string(list_sort(list_transform(string_split(raw, ','), lambda t: upper(replace(t, ' ', '')))), ', ') AS canonical FROM (
SELECT 'service_type' AS column_name, service_type AS raw FROM services
UNION
SELECT 'service_type', service_type FROM services_legacy
UNION
SELECT 'service_scope' AS column_name, service_scope AS raw FROM services
UNION
SELECT 'service_scope', service_scope FROM services_legacy
UNION
SELECT 'client_target_groups' AS column_name, client_target_groups AS raw FROM services
UNION
SELECT 'client_target_groups', client_target_groups FROM services_legacy
UNION
SELECT 'client_feedback_channel' AS column_name, client_feedback_channel AS raw FROM services
UNION
SELECT 'client_feedback_channel', client_feedback FROM services_legacy
) WHERE raw IS NOT NULL
