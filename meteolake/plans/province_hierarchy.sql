-- Every province with its community, in Spanish name order (case and accents ignored).
SELECT CAST(p.province_code AS SMALLINT) AS province_code, p.province,
       CAST(p.community_code AS SMALLINT) AS community_code, c.community
FROM provinces p JOIN communities c ON c.community_code = p.community_code
ORDER BY lower(strip_accents(p.province)), 1
