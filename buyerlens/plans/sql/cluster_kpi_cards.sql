SELECT * EXCLUDE (run_date)
FROM ${run_kpi_cards}
WHERE run_date = (SELECT max(run_date) FROM segment_exports)
