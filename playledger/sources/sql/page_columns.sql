    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc,
    coalesce(body, '') <> '' AND doc IS NULL AS malformed,
    status_code <> 200 OR malformed AS failed,
    coalesce(json_extract(doc, '$.items[*]'), []) AS elements
