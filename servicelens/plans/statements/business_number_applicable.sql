-- business_number_applicable: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id, client_target_groups FROM si_all WHERE contains(client_target_groups, 'ECONOM') AND cra_bn_identifier_usage = 'NA'
