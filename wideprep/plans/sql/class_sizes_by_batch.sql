-- Class balance per lot; lots compared trimmed and lower-cased.
WITH c AS (
  SELECT lower(trim(batch)) AS batch, y AS label, count(*) AS row_count
  FROM samples GROUP BY 1, 2
)
SELECT batch, label, CAST(row_count AS BIGINT) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY batch) AS share
FROM c
