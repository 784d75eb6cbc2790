-- Provinces of the community of the province with the most fact rows.
WITH counts AS (
  SELECT province_code, COUNT(*) AS n FROM observations WHERE province_code IS NOT NULL GROUP BY 1),
chosen AS (
  SELECT c.community FROM counts
  JOIN provinces p ON CAST(p.province_code AS INTEGER) = counts.province_code
  JOIN communities c ON CAST(c.community_code AS INTEGER) = CAST(p.community_code AS INTEGER)
  ORDER BY counts.n DESC, counts.province_code LIMIT 1)
SELECT CAST(p.province_code AS SMALLINT) AS province_code, p.province
FROM provinces p JOIN communities c ON CAST(c.community_code AS INTEGER) = CAST(p.community_code AS INTEGER)
WHERE c.community = (SELECT community FROM chosen)
