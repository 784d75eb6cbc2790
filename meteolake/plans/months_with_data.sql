-- Years and months with temp_mean values, with station-day and station counts.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre','Noviembre','Diciembre'][month(date)] AS month_name,
       COUNT(*) AS n_rows, COUNT(DISTINCT station_id) AS stations
FROM observations WHERE temp_mean IS NOT NULL GROUP BY 1, 2, 3
