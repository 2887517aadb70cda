WITH RECURSIVE $play_items,
walk(batch_id, page_no, next_cursor, items_read, reason) AS (
  SELECT DISTINCT batch_id, -1, NULL::VARCHAR, 0::BIGINT, NULL::VARCHAR FROM landed_pages
  UNION ALL
  SELECT batch_id, page_no, next_cursor,
    read_before + CASE WHEN reason IS NULL OR reason IN ('short_page', 'no_cursor') THEN items ELSE 0 END,
    reason
  FROM (
    SELECT w.batch_id, w.page_no + 1 AS page_no, p.doc ->> '$.cursors.before' AS next_cursor,
      w.items_read AS read_before, len(p.elements) AS items,
      CASE
        WHEN p.batch_id IS NULL THEN 'missing_page'
        WHEN p.page_no > 0 AND p.before_cursor IS DISTINCT FROM w.next_cursor THEN 'wrong_cursor'
        WHEN p.failed THEN 'failed'
        WHEN len(p.elements) = 0 THEN 'empty_page'
        WHEN len(p.elements) < 50 THEN 'short_page'
        WHEN coalesce(p.doc ->> '$.cursors.before', '') = '' THEN 'no_cursor'
      END AS reason
    FROM walk w LEFT JOIN landed_pages p ON p.batch_id = w.batch_id AND p.page_no = w.page_no + 1
    WHERE w.reason IS NULL
  )
)
SELECT batch_id, (SELECT count(*) FROM landed_pages p WHERE p.batch_id = walk.batch_id) AS pages_landed,
  page_no AS stop_page, reason AS stop_reason, items_read
FROM walk WHERE reason IS NOT NULL
