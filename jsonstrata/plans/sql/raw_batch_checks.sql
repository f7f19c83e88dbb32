{raw_history}
SELECT run_id, endpoint, row_count, null_count, status_count, metric_count, json_count, repeat_count, passed
FROM verdicts
