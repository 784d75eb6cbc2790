-- Every raw province spelling with its trimmed title-case form.
SELECT province, array_to_string(list_transform(regexp_extract_all(regexp_replace(province, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda p: CASE WHEN regexp_matches(p, '^\p{L}') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '') AS normalized, COUNT(*) AS n_rows FROM readings WHERE province IS NOT NULL GROUP BY province
