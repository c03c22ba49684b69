-- Per trial and distinct document text: SHA-256, first fetch and number of copies.
SELECT isrctn_id, sha256(raw_xml) AS payload_hash, min(fetched_at) AS first_fetched_at, count(*) AS copies
FROM trial_xml GROUP BY isrctn_id, raw_xml
