-- psi_report_history: alert levels of all stored drift reports
SELECT source, ds, feature_index, max(s) AS max_psi,
       CASE WHEN max(s) >= 0.25 THEN 'alert' WHEN max(s) >= 0.1 THEN 'warning' WHEN max(s) IS NOT NULL THEN 'stable' END AS level,
       min(psi_between) FILTER (WHERE s >= 0.1) AS warning_since, min(psi_between) FILTER (WHERE s >= 0.25) AS alert_since
FROM (SELECT *, CASE WHEN NOT isnan(psi_score) THEN psi_score END AS s FROM psi_reports) GROUP BY ALL
