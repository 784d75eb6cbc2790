-- The province dimension with integer codes.
SELECT CAST(province_code AS SMALLINT) AS province_code, province, CAST(community_code AS SMALLINT) AS community_code
FROM provinces
