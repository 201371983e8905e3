-- Labelled, unlabelled and all rows of mixed_records.
SELECT CAST(count(DISTINCT y) AS BIGINT) AS class_count,
       CAST(count(y) AS BIGINT) AS labeled_rows,
       CAST(count(*) - count(y) AS BIGINT) AS unlabeled_rows,
       CAST(count(*) AS BIGINT) AS row_count,
       count(y) = count(*) AS covered
FROM mixed_records
