-- merge_services: statement of the job's result over the harmonised tables.
SELECT * FROM si_all
