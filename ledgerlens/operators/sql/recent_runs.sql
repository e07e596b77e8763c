-- the five latest run-log rows
SELECT log_id, run_time, data_source, records_added, records_enriched, notes FROM api_run_log ORDER BY log_id DESC LIMIT 5
