-- Expects runs(run_at). The readable lines that those runs leave in Bronze, each with the run that loaded it.
WITH lines AS (FROM ${positional_records} WHERE readable AND layout = 'daily')
SELECT dataset, f, file_path, (SELECT min(run_at) FROM runs WHERE run_at >= arrived_at) AS run_at
FROM lines
WHERE arrived_at <= (SELECT max(run_at) FROM runs) AND (
    dataset = 'Transactions' AND file_path NOT IN (SELECT _source_file FROM bronze_transactions)
    OR dataset = 'Inventory' AND file_path NOT IN (SELECT _source_file FROM bronze_inventory)
)
UNION ALL
SELECT dataset, f, file_path, run_at
FROM lines JOIN runs ON file_date = (run_at + INTERVAL 330 MINUTE)::DATE AND arrived_at <= run_at
WHERE dataset IN ('Product', 'Store')
QUALIFY run_at = max(run_at) OVER (PARTITION BY dataset)
