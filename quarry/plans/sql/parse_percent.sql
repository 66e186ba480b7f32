-- Sector shares of every bronze country row parsed from percentage text.
SELECT Country, _batch_id AS batch_id, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS agriculture_pct, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS industry_pct,
       CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS service_pct, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END + CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS sector_sum FROM bronze_countries
