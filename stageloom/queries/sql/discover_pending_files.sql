WITH pending AS (
    SELECT job_name, file_path, string_split(file_path, '/')[-1] AS name,
           regexp_replace(name, '\.[^.]*$', '') AS created_by,
           target_name || '_' || created_by || '.csv' AS staged_name
    FROM job_configs JOIN landing_files ON starts_with(file_path, source_prefix)
    WHERE job_type = 'raw_to_staging' AND NOT contains(file_path[length(source_prefix) + 1:], '/')
      AND NOT contains(file_path, 'processed_by_staging') AND NOT starts_with(name, '.')
)
SELECT job_name, file_path, created_by, staged_name,
       row_number() OVER (PARTITION BY job_name ORDER BY staged_name, file_path) AS load_order,
       count(line_id) AS n_lines, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS n_bytes
FROM pending LEFT JOIN landing_lines USING (file_path)
GROUP BY job_name, file_path, created_by, staged_name
