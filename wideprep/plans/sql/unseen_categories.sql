-- Values of the categorical measurement columns (at most 10 distinct
-- non-null values in samples) found in unlabeled_samples but never in samples.
WITH t AS (
  UNPIVOT (SELECT COLUMNS('^[fkvn][0-9]+$')::DOUBLE FROM samples)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), s AS (
  UNPIVOT (SELECT COLUMNS('^[fkvn][0-9]+$')::DOUBLE FROM unlabeled_samples)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), categorical AS (
  SELECT column_name FROM t GROUP BY column_name HAVING count(DISTINCT value) <= 10
), known AS (
  SELECT DISTINCT column_name, value FROM t
)
SELECT s.column_name, s.value, CAST(count(*) AS BIGINT) AS row_count
FROM s JOIN categorical USING (column_name)
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = s.column_name AND k.value = s.value)
GROUP BY s.column_name, s.value
