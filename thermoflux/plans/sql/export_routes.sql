-- Signal of every distinct export file by its folder name, with its line count.
WITH lines AS (
  SELECT source_file FROM hr_readings UNION ALL SELECT source_file FROM skin_readings
  UNION ALL SELECT source_file FROM env_readings UNION ALL SELECT source_file FROM cbt_readings
), counted AS (
  SELECT source_file, count(*) AS n_lines FROM lines GROUP BY source_file
), foldered AS (
  SELECT source_file, n_lines, lower(regexp_extract(source_file, '^(.*)/[^/]*$', 1)) AS folder,
         regexp_extract(source_file, '[^/]*$') AS file_name FROM counted
)
SELECT source_file,
       CASE WHEN contains(folder, 'heart rate') THEN 'heart_rate'
            WHEN contains(folder, 'wrist temp') THEN 'skin_temperature'
            WHEN contains(folder, 'environmental') THEN 'environment'
            WHEN contains(folder, 'cbt') THEN 'cbt' END AS signal,
       CASE WHEN regexp_matches(lower(file_name), '^user[0-9]+')
            THEN regexp_extract(lower(file_name), '^(user[0-9]+)', 1)
            ELSE split_part(regexp_replace(lower(file_name), '\.[^.]*$', ''), '_', 1) END AS user_id,
       n_lines
FROM foldered
