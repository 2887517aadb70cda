WITH $refresh_counts
SELECT attempt, table_name,
  CASE WHEN attempt = 1 AND table_name NOT LIKE 'stg%' THEN rows_before ELSE rows_after END AS row_count
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM refresh_counts)
