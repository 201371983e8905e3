-- Per measurement column: range over samples (nulls and NaN ignored) and the
-- unlabeled_samples values scored, below and above it.
WITH t AS (
  UNPIVOT (SELECT COLUMNS('^[fkvn][0-9]+$')::DOUBLE FROM samples)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), r AS (
  SELECT column_name,
         min(value) FILTER (WHERE NOT isnan(value)) AS train_min,
         max(value) FILTER (WHERE NOT isnan(value)) AS train_max
  FROM t GROUP BY column_name
), s AS (
  UNPIVOT (SELECT COLUMNS('^[fkvn][0-9]+$')::DOUBLE FROM unlabeled_samples)
  ON COLUMNS(*) INTO NAME column_name VALUE value
)
SELECT r.column_name, r.train_min, r.train_max,
       CAST(count(s.value) FILTER (WHERE NOT isnan(s.value)) AS BIGINT) AS scored_rows,
       CAST(count(*) FILTER (WHERE s.value < r.train_min) AS BIGINT) AS below_count,
       CAST(count(*) FILTER (WHERE s.value > r.train_max AND NOT isnan(s.value)) AS BIGINT) AS above_count
FROM r LEFT JOIN s USING (column_name)
GROUP BY r.column_name, r.train_min, r.train_max
