-- Lab sheets as five numeric columns (NaN as null) with the 0-based position in each file.
SELECT source_file, row_index,
       row_number() OVER (PARTITION BY source_file ORDER BY row_index) - 1 AS position,
       CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
       CASE WHEN isnan(ambient_temp) THEN NULL ELSE ambient_temp END AS ambient_temp,
       CASE WHEN isnan(cbt_celsius) THEN NULL ELSE cbt_celsius END AS cbt_celsius,
       CASE WHEN isnan(skin_temperature) THEN NULL ELSE skin_temperature END AS skin_temperature,
       CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS heart_rate
FROM lab_rows
