-- Every raw province spelling resolved to a province code.
SELECT r.province, COALESCE(a.canonical, r.province) AS canonical, CAST(p.province_code AS SMALLINT) AS province_code, r.n_rows
FROM (SELECT province, COUNT(*) AS n_rows FROM readings WHERE province IS NOT NULL GROUP BY province) r
LEFT JOIN province_aliases a ON a.alias = r.province
LEFT JOIN provinces p ON p.province = COALESCE(a.canonical, r.province)
