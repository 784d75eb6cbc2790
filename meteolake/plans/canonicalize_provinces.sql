-- Every raw province spelling mapped through the alias list.
SELECT r.province, COALESCE(a.canonical, r.province) AS canonical, a.alias IS NOT NULL AS matched, r.n_rows
FROM (SELECT province, COUNT(*) AS n_rows FROM readings WHERE province IS NOT NULL GROUP BY province) r
LEFT JOIN province_aliases a ON a.alias = r.province
