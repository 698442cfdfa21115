WITH lines AS (
    SELECT file_path, line_text, dense_rank() OVER (ORDER BY modified_at, file_path) AS arrival
    FROM landing_files JOIN landing_lines USING (file_path)
    WHERE trim(line_text, ' ') <> ''
),
files AS (
    SELECT file_path, arrival, count(*) AS n_lines, count(*) FILTER (first_arrival < arrival) AS n_seen_before,
           list(line_text ORDER BY line_text) AS content
    FROM (SELECT *, min(arrival) OVER (PARTITION BY line_text) AS first_arrival FROM lines)
    GROUP BY ALL
)
SELECT file_path, n_lines, n_seen_before,
       nullif(first(file_path) OVER (PARTITION BY content ORDER BY arrival), file_path) AS copy_of
FROM files
