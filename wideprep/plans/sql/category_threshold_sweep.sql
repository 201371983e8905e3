-- For each threshold k from 2 to 32: feature columns of samples with at most
-- k distinct non-null values, and the one-hot slots they would need.
WITH t AS (
  UNPIVOT (SELECT COLUMNS('^([fkvn][0-9]+|ok)$')::DOUBLE FROM samples)
  ON COLUMNS(*) INTO NAME column_name VALUE value
), d AS (
  SELECT column_name, count(DISTINCT value) AS n FROM t GROUP BY column_name
), k AS (
  SELECT CAST(range AS INTEGER) AS max_categories FROM range(2, 33)
)
SELECT k.max_categories,
       CAST(count(d.column_name) AS BIGINT) AS categorical_features,
       CAST(coalesce(sum(d.n - 1), 0) AS BIGINT) AS encoded_slots
FROM k LEFT JOIN d ON d.n <= k.max_categories
GROUP BY k.max_categories
