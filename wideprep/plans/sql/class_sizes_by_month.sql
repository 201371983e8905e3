-- Class balance per UTC calendar month of recorded_at.
WITH c AS (
  SELECT CAST(date_trunc('month', timezone('UTC', recorded_at)) AS DATE) AS month, y AS label, count(*) AS row_count
  FROM samples GROUP BY 1, 2
)
SELECT month, label, CAST(row_count AS BIGINT) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY month) AS share
FROM c
