CASE WHEN regexp_full_match(
      played_at_text,
      '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)'
    ) THEN try_cast(
      regexp_replace(replace(played_at_text, ',', '.'), '(T\d\d:\d\d)([Z+-])', '\1:00\2')
      AS TIMESTAMPTZ
    ) END
