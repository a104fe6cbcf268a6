SELECT week_idx, loaded_at AS last_loaded_at, batch_id AS last_batch_id, status AS last_status,
       count(DISTINCT batch_id) FILTER (status = 'FAILED') OVER week AS failed_batches,
       max(loaded_at) FILTER (status = 'SUCCESS') OVER week AS last_success_at
FROM load_log
WHERE table_name = 'SALES_RAW' AND week_idx IS NOT NULL
WINDOW week AS (PARTITION BY week_idx)
QUALIFY row_number() OVER (week ORDER BY loaded_at DESC, batch_id DESC, status DESC) = 1
