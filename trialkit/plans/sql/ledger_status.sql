-- Ledger rows per source and stored status.
SELECT source_code, status, count(*) AS n FROM load_ledger GROUP BY 1, 2
