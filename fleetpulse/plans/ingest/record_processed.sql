SELECT *, false AS is_new FROM ledger
UNION ALL
SELECT filename, max(received_at), true FROM raw_samples ANTI JOIN ledger USING (filename) GROUP BY filename
