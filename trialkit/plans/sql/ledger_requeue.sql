-- Interrupted records returned to pending; everything else unchanged.
SELECT source_record_id, source_code, CASE WHEN status = 'processing' THEN 'pending' ELSE status END AS status,
       error_message, created_at
FROM load_ledger
