WITH $staged_payloads,
$load_counts
SELECT table_name, rows_before, rows_inserted, yielded - rows_inserted AS rows_matched,
  rows_before + rows_inserted AS rows_after
FROM load_counts
