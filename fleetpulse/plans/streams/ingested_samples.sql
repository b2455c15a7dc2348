-- The samples of the earliest sound delivery of each new, matching name, in the shape of raw_samples.
SELECT filename, line_no - 1 AS entry_no, du_id, ts, temperature, voltage, COLUMNS('trace_.'),
       modified_at AS received_at
FROM $delivered_samples ANTI JOIN ledger USING (filename)
WHERE sound AND path = '/data/raw/' || filename AND filename GLOB 'SITE*_MD_*-10s-*'
QUALIFY rank() OVER (PARTITION BY filename ORDER BY modified_at, content) = 1
