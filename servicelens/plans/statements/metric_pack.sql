-- metric_pack: the data-pack metrics transposed; each /*job*/ marker stands for that job's full statement.
SELECT * FROM (
  PIVOT (
    SELECT fiscal_yr, metric, value FROM (
      SELECT fiscal_yr, CAST(total_services AS DOUBLE) AS "total_services", CAST(num_transactions_total AS DOUBLE) AS "num_transactions_total", CAST(num_applications_online AS DOUBLE) AS "num_applications_online", CAST(num_phone_apps_enquiries AS DOUBLE) AS "num_phone_apps_enquiries", CAST(num_applications_in_person AS DOUBLE) AS "num_applications_in_person", CAST(online_percentage AS DOUBLE) AS "online_percentage", CAST(phone_percentage AS DOUBLE) AS "phone_percentage", CAST(in_person_percentage AS DOUBLE) AS "in-person_percentage", CAST(total_services_omni AS DOUBLE) AS "total_services_omni", CAST(num_transactions_total_omni AS DOUBLE) AS "num_transactions_total_omni", CAST(num_applications_online_omni AS DOUBLE) AS "num_applications_online_omni", CAST(num_phone_apps_enquiries_omni AS DOUBLE) AS "num_phone_apps_enquiries_omni", CAST(num_applications_in_person_omni AS DOUBLE) AS "num_applications_in_person_omni", CAST(omni_service_percentage AS DOUBLE) AS "omni_service_percentage", CAST(omni_online_percentage AS DOUBLE) AS "omni_online_percentage", CAST(omni_phone_percentage AS DOUBLE) AS "omni_phone_percentage", CAST(omni_in_person_percentage AS DOUBLE) AS "omni_in-person_percentage", CAST(total_services_ext AS DOUBLE) AS "total_services_ext", CAST(num_transactions_total_ext AS DOUBLE) AS "num_transactions_total_ext", CAST(num_applications_online_ext AS DOUBLE) AS "num_applications_online_ext", CAST(num_phone_apps_enquiries_ext AS DOUBLE) AS "num_phone_apps_enquiries_ext", CAST(num_applications_in_person_ext AS DOUBLE) AS "num_applications_in_person_ext", CAST(total_orgs_ext AS DOUBLE) AS "total_orgs_ext", CAST(num_applications_by_mail_ext AS DOUBLE) AS "num_applications_by_mail_ext", CAST(num_applications_online_ext_excl_services AS DOUBLE) AS "num_applications_online_ext_excl_services", CAST(num_applications_in_person_ext_excl_services AS DOUBLE) AS "num_applications_in_person_ext_excl_services", CAST(num_transactions_total_ext_excl_services AS DOUBLE) AS "num_transactions_total_ext_excl_services", CAST(total_programs_ext AS DOUBLE) AS "total_programs_ext", CAST(total_services_ext_online AS DOUBLE) AS "total_services_ext_online", CAST(total_services_ext_1oip AS DOUBLE) AS "total_services_ext_1oip", CAST(ext_online_service_percentage AS DOUBLE) AS "ext_online_service_percentage", CAST(ext_1oip_service_percentage AS DOUBLE) AS "ext_1oip_service_percentage", CAST(total_standards_ext AS DOUBLE) AS "total_standards_ext", CAST(total_standards_met_ext AS DOUBLE) AS "total_standards_met_ext", CAST(ext_standard_met_percentage AS DOUBLE) AS "ext_standard_met_percentage", CAST(total_services_ext_hv AS DOUBLE) AS "total_services_ext_hv", CAST(total_services_ext_hv_online AS DOUBLE) AS "total_services_ext_hv_online", CAST(total_services_ext_hv_1oip AS DOUBLE) AS "total_services_ext_hv_1oip", CAST(ext_hv_online_service_percentage AS DOUBLE) AS "ext_hv_online_service_percentage", CAST(ext_hv_1oip_service_percentage AS DOUBLE) AS "ext_hv_1oip_service_percentage", CAST(total_standards_ext_hv AS DOUBLE) AS "total_standards_ext_hv", CAST(total_standards_met_ext_hv AS DOUBLE) AS "total_standards_met_ext_hv", CAST(ext_hv_standard_met_percentage AS DOUBLE) AS "ext_hv_standard_met_percentage"
      FROM (/*channel_mix*/) AS channel_mix LEFT JOIN (/*omnichannel_mix*/) AS omnichannel_mix USING (fiscal_yr) LEFT JOIN (/*external_totals*/) AS external_totals USING (fiscal_yr) LEFT JOIN (/*external_programs*/) AS external_programs USING (fiscal_yr) LEFT JOIN (/*external_online*/) AS external_online USING (fiscal_yr) LEFT JOIN (/*external_standards*/) AS external_standards USING (fiscal_yr) LEFT JOIN (/*external_high_volume_online*/) AS external_high_volume_online USING (fiscal_yr) LEFT JOIN (/*external_high_volume_standards*/) AS external_high_volume_standards USING (fiscal_yr)
    ) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (fiscal_yr))))
  ) ON fiscal_yr USING first(value) GROUP BY metric
)
