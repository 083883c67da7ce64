WITH runs (run_at) AS (SELECT TIMESTAMP '2026-03-02 07:00:00' + to_days(unnest([0, 1, 2, 3, 4]))),
delivered AS ${daily_deliveries},
loaded_transactions AS ${grown_transactions},
loaded_store AS ${swapped_store},
transactions AS ${cleaned_transactions},
store AS ${cleaned_store}
FROM ${sales_mart}
