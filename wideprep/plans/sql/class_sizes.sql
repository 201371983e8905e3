-- Rows per label of samples, null label as its own group, largest first.
SELECT y AS label,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, y ASC NULLS LAST) AS INTEGER) AS rank
FROM samples
GROUP BY y
