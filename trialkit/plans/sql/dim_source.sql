-- Source register with an id derived from the code alone.
SELECT source_code,
       substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS source_id
FROM (SELECT source_code, md5('source:' || to_json([source_code])) AS h
      FROM (SELECT DISTINCT source_code FROM load_ledger WHERE source_code IS NOT NULL))
