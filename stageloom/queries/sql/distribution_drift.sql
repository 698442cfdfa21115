WITH files AS (
    SELECT file_stem, lag(file_stem) OVER (ORDER BY file_stem) AS previous_stem
    FROM customer_exports GROUP BY file_stem
),
shares AS (
    SELECT file_stem, column_name, value, count(*) / sum(count(*)) OVER (PARTITION BY file_stem, column_name) AS share
    FROM customer_exports
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (c_salutation, c_preferred_cust_flag, c_birth_country, c_mktsegment))
    GROUP BY file_stem, column_name, value
),
compared AS (
    SELECT f.file_stem, column_name, previous_stem, value,
           coalesce(sum(share) FILTER (s.file_stem = f.file_stem), 0) AS share_now,
           coalesce(sum(share) FILTER (s.file_stem = previous_stem), 0) AS share_before
    FROM files f JOIN shares s ON s.file_stem IN (f.file_stem, previous_stem)
    WHERE previous_stem IS NOT NULL
    GROUP BY ALL
)
SELECT file_stem, column_name, previous_stem, sum(abs(share_now - share_before)) / 2 AS distance,
       count(*) FILTER (share_before = 0) AS n_new_values, count(*) FILTER (share_now = 0) AS n_lost_values
FROM compared GROUP BY ALL
