-- standard_issue_report: statement of the job's result over the harmonised tables.
, catalogue (issue, severity_en, severity_fr, description_en, action_en, description_fr, action_fr) AS (
  VALUES
    ('qa_unregistered_sid', '0-Error', '0-Erreur', 'The service id is not in the service id registry.', 'Check the id for typing errors and use the id assigned to your organisation.', 'L''identifiant de service ne figure pas au registre des identifiants.', 'Vérifier l''identifiant et utiliser celui attribué à votre organisation.'),
    ('qa_reused_id', '0-Error', '0-Erreur', 'The service id is registered to another organisation, or was transferred away before the year ended.', 'Report this service under an id that your organisation holds for the whole year.', 'L''identifiant de service appartient à une autre organisation ou a été transféré avant la fin de l''exercice.', 'Déclarer ce service sous un identifiant que votre organisation détient pour tout l''exercice.'),
    ('qa_si_fiscal_yr_out_of_scope', '0-Error', '0-Erreur', 'The fiscal year has not ended yet, so it cannot be reported.', 'Correct the year if it is mistyped; otherwise report once the year is over.', 'L''exercice n''est pas encore terminé et ne peut pas être déclaré.', 'Corriger l''exercice s''il est mal saisi; sinon, déclarer une fois l''exercice terminé.'),
    ('qa_client_feedback_contradiction', '2-Suggestion', '2-Suggestion', 'The feedback channels and the online feedback interaction point disagree.', 'Make the online feedback point and the list of feedback channels consistent.', 'Les modes de rétroaction et le point d''interaction en ligne pour la rétroaction se contredisent.', 'Rendre cohérents le point de rétroaction en ligne et la liste des modes de rétroaction.'),
    ('qa_ss_vol_without_si_vol', '2-Suggestion', '2-Suggestion', 'The service standards report volumes but the service reports no applications.', 'Report the service''s application volume by channel.', 'Les normes de service déclarent des volumes, mais le service ne déclare aucune demande.', 'Déclarer le volume de demandes du service par mode de prestation.'),
    ('qa_no_si_app_volume', '2-Suggestion', '2-Suggestion', 'The service reports no application volume.', 'Choose a measure of demand for the service and report it as applications.', 'Le service ne déclare aucun volume de demandes.', 'Choisir une mesure de la demande pour le service et la déclarer comme demandes.'),
    ('qa_use_of_cra_bn_applicable', '2-Suggestion', '2-Suggestion', 'The service targets businesses but reports the business number as not applicable.', 'State whether the service uses the business number.', 'Le service vise les entreprises, mais déclare le numéro d''entreprise non applicable.', 'Indiquer si le service utilise le numéro d''entreprise.'),
    ('qa_program_id_wrong_org', '0-Error', '0-Erreur', 'Some program ids of the service do not belong to the organisation.', 'Keep only program ids from the organisation''s program inventory.', 'Certains codes de programme du service n''appartiennent pas à l''organisation.', 'Ne garder que les codes du répertoire des programmes de l''organisation.'),
    ('qa_program_id_old', '1-Warning', '1-Avertissement', 'Some program ids of the service were retired before the reported year.', 'Replace retired program ids with those valid for the year.', 'Certains codes de programme du service ont été retirés avant l''exercice déclaré.', 'Remplacer les codes retirés par ceux valides pour l''exercice.'),
    ('qa_extreme_volume_variation', '2-Suggestion', '2-Suggestion', 'The latest application volume is far outside the service''s earlier years.', 'Review the reported application volumes.', 'Le dernier volume de demandes s''écarte fortement des exercices précédents.', 'Revoir les volumes de demandes déclarés.'),
    ('qa_no_volume_variation', '2-Suggestion', '2-Suggestion', 'The service reports the same application volume every year for at least four years.', 'Review the reported application volumes.', 'Le service déclare le même volume de demandes chaque année depuis au moins quatre ans.', 'Revoir les volumes de demandes déclarés.'),
    ('qa_ss_fiscal_yr_out_of_scope', '0-Error', '0-Erreur', 'The fiscal year has not ended yet, so it cannot be reported.', 'Correct the year if it is mistyped; otherwise report once the year is over.', 'L''exercice n''est pas encore terminé et ne peut pas être déclaré.', 'Corriger l''exercice s''il est mal saisi; sinon, déclarer une fois l''exercice terminé.'),
    ('qa_performance_over_100', '0-Error', '0-Erreur', 'The volume meeting the target is larger than the total volume.', 'Correct the total volume and the volume meeting the target.', 'Le volume respectant la cible dépasse le volume total.', 'Corriger le volume total et le volume respectant la cible.'),
    ('qa_no_ss_volume', '1-Warning', '1-Avertissement', 'The service standard reports no volume.', 'Report the volumes the standard''s performance is measured on.', 'La norme de service ne déclare aucun volume.', 'Déclarer les volumes sur lesquels le rendement de la norme est mesuré.')
),
flags AS (
  SELECT fiscal_yr, org_id, service_id, department_en, department_fr, service_standard_id,
    coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0) AS volume_meeting_target, coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) AS total_volume, performance,
    coalesce((CASE WHEN TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER) BETWEEN 1 AND 9999 THEN make_date(TRY_CAST(split_part(fiscal_yr, '-', -1) AS INTEGER), 4, 1) END) >= current_date, false) AS qa_ss_fiscal_yr_out_of_scope,
    coalesce(TRY_CAST(trunc(TRY_CAST(volume_meeting_target AS DECIMAL(38,6))) AS BIGINT), 0) > coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) AS qa_performance_over_100,
    coalesce(TRY_CAST(trunc(TRY_CAST(total_volume AS DECIMAL(38,6))) AS BIGINT), 0) = 0 AS qa_no_ss_volume
  FROM ss_all WHERE fiscal_yr IN ('2023-2024', '2024-2025')
),
issues AS (SELECT *, 'qa_ss_fiscal_yr_out_of_scope' AS issue FROM flags WHERE qa_ss_fiscal_yr_out_of_scope UNION ALL SELECT *, 'qa_performance_over_100' AS issue FROM flags WHERE qa_performance_over_100 UNION ALL SELECT *, 'qa_no_ss_volume' AS issue FROM flags WHERE qa_no_ss_volume)
SELECT i.fiscal_yr, i.org_id, i.service_id, i.department_en, i.department_fr, i.service_standard_id, i.issue,
  c.severity_en, c.severity_fr, c.description_en, c.description_fr, c.action_en, c.action_fr,
  i.volume_meeting_target, i.total_volume, i.performance
FROM issues i JOIN catalogue c ON c.issue = i.issue
