-- Zero cells of samples over all cells. Zero: numeric 0, false, or text
-- trimming to a number equal to 0; timestamps never count.
WITH z AS (
  SELECT sum(
      (COLUMNS(lambda c: c NOT IN ('batch', 'tag', 'note', 'ok', 'recorded_at', 'loaded_at')) = 0)::INT
    ) AS n
  FROM samples
), zs AS (
  SELECT CAST(list_sum(list_value(*COLUMNS(*))) AS BIGINT) AS zero_count FROM z
), t AS (
  SELECT count(*) FILTER (WHERE TRY_CAST(trim(tag) AS DOUBLE) = 0)
       + count(*) FILTER (WHERE TRY_CAST(trim(note) AS DOUBLE) = 0)
       + count(*) FILTER (WHERE TRY_CAST(trim(batch) AS DOUBLE) = 0)
       + count(*) FILTER (WHERE NOT ok) AS n,
         count(*) AS rows
  FROM samples
)
SELECT CAST(zs.zero_count + t.n AS BIGINT) AS zero_count,
       CAST(t.rows * 95 AS BIGINT) AS cell_count,
       CASE WHEN t.rows = 0 THEN NULL ELSE (zs.zero_count + t.n) / (t.rows * 95.0) END AS zero_fraction
FROM zs, t
