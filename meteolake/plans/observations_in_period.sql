-- Summer facts from 2022-06-01 to 2024-08-31 of the five provinces with the most rows.
WITH top AS (
  SELECT province_code FROM observations WHERE province_code IS NOT NULL
  GROUP BY province_code ORDER BY COUNT(*) DESC, province_code LIMIT 5)
SELECT * FROM observations
WHERE date BETWEEN DATE '2022-06-01' AND DATE '2024-08-31'
  AND month(date) IN (6, 7, 8)
  AND province_code IN (SELECT province_code FROM top)
