-- Raw sheet cleaning: 9999 to null, rows with fewer than 4 values dropped, first of identical rows kept.
WITH typed AS (
  SELECT source_file, row_index,
         CASE WHEN isnan(humidity) OR humidity = 9999 THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(ambient_temp) OR ambient_temp = 9999 THEN NULL ELSE ambient_temp END AS ambient_temp,
         CASE WHEN isnan(cbt_celsius) OR cbt_celsius = 9999 THEN NULL ELSE cbt_celsius END AS cbt_celsius,
         CASE WHEN isnan(skin_temperature) OR skin_temperature = 9999 THEN NULL ELSE skin_temperature END AS skin_temperature,
         CASE WHEN isnan(heart_rate) OR heart_rate = 9999 THEN NULL ELSE heart_rate END AS heart_rate
  FROM lab_rows
), dense AS (
  SELECT * FROM typed
  WHERE (humidity IS NOT NULL)::INT + (ambient_temp IS NOT NULL)::INT + (cbt_celsius IS NOT NULL)::INT
        + (skin_temperature IS NOT NULL)::INT + (heart_rate IS NOT NULL)::INT >= 4
)
SELECT source_file, min(row_index) AS row_index, humidity, ambient_temp, cbt_celsius, skin_temperature, heart_rate
FROM dense
GROUP BY source_file, humidity, ambient_temp, cbt_celsius, skin_temperature, heart_rate
