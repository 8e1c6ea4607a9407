-- Subject key of every distinct export file of the four reading tables.
WITH files AS (
  SELECT source_file FROM hr_readings UNION SELECT source_file FROM skin_readings
  UNION SELECT source_file FROM env_readings UNION SELECT source_file FROM cbt_readings
), named AS (
  SELECT source_file, regexp_extract(source_file, '[^/]*$') AS file_name FROM files
)
SELECT source_file, file_name,
       CASE WHEN regexp_matches(lower(file_name), '^user[0-9]+')
            THEN regexp_extract(lower(file_name), '^(user[0-9]+)', 1)
            ELSE split_part(regexp_replace(lower(file_name), '\.[^.]*$', ''), '_', 1) END AS user_id
FROM named
