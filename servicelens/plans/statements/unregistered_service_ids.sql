-- unregistered_service_ids: statement of the job's result over the harmonised tables.
SELECT fiscal_yr, org_id, service_id FROM si_all s WHERE NOT EXISTS (SELECT 1 FROM service_registry r WHERE r.service_id = s.service_id)
