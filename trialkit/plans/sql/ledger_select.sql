-- The 500 oldest pending records, ranked.
SELECT CAST(row_number() OVER (ORDER BY created_at, source_record_id, source_code) AS INTEGER) AS rank,
       source_record_id, source_code, status
FROM (SELECT * FROM load_ledger WHERE status = 'pending' ORDER BY created_at, source_record_id, source_code LIMIT 500)
