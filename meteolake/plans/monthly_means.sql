-- Mean temp_mean per calendar month, nationally (NULL code) and per province.
WITH v AS (SELECT province_code, CAST(month(date) AS INTEGER) AS month, temp_mean FROM observations WHERE temp_mean IS NOT NULL),
names AS (SELECT ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'] AS n)
SELECT NULL::SMALLINT AS province_code, month, (SELECT n FROM names)[month] AS month_name,
       CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean) AS mean, COUNT(temp_mean) AS n_rows
FROM v GROUP BY month
UNION ALL
SELECT province_code, month, (SELECT n FROM names)[month], CAST(SUM(temp_mean) AS DOUBLE) / COUNT(temp_mean), COUNT(temp_mean)
FROM v WHERE province_code IS NOT NULL GROUP BY province_code, month
