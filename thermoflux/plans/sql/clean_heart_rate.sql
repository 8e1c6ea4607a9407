-- Clean UTC heart-rate readings: strict parsing, 30..220 bpm, first line per subject and instant.
WITH lines AS (
  SELECT CASE WHEN regexp_matches(lower(regexp_extract(source_file, '[^/]*$')), '^user[0-9]+')
              THEN regexp_extract(lower(regexp_extract(source_file, '[^/]*$')), '^(user[0-9]+)', 1)
              ELSE split_part(regexp_replace(lower(regexp_extract(source_file, '[^/]*$')), '\.[^.]*$', ''), '_', 1)
         END AS user_id,
         trim(time_text) AS t, trim(bpm_text) AS b, source_file, row_no
  FROM hr_readings
), parsed AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+00:00)?')
              THEN TRY_CAST(replace(regexp_replace(t, '(Z|\+00:00)$', ''), 'T', ' ') AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(b AS DOUBLE) END AS hr,
         source_file, row_no
  FROM lines
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY source_file, row_no) AS rn
  FROM parsed WHERE ts IS NOT NULL AND hr BETWEEN 30 AND 220
)
SELECT user_id, ts AS "timestamp", hr AS heart_rate FROM ranked WHERE rn = 1
