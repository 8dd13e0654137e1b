-- department_list: statement of the job's result over the harmonised tables.
SELECT org_id, department_en, department_fr FROM dept
