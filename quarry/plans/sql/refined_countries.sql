-- Refined countries without audit columns.
WITH countries AS (
  SELECT Country, Currency, Name, Region, Population, Area_sq_mi, Pop_Density_per_sq_mi, Coastline_coast_per_area_ratio, Net_migration, Infant_mortality_per_1000_births, GDP_per_capita, Literacy_percent, Phones_per_1000, Arable_percent, Crops_percent, Other_percent, Climate, Birthrate, Deathrate, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS Agriculture, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS Industry, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS Service
  FROM bronze_countries WHERE Country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Country ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          bronze_countries.Currency DESC NULLS LAST, bronze_countries.Name DESC NULLS LAST, bronze_countries.Region DESC NULLS LAST, bronze_countries.Population DESC NULLS LAST, bronze_countries.Area_sq_mi DESC NULLS LAST, bronze_countries.Pop_Density_per_sq_mi DESC NULLS LAST, bronze_countries.Coastline_coast_per_area_ratio DESC NULLS LAST, bronze_countries.Net_migration DESC NULLS LAST, bronze_countries.Infant_mortality_per_1000_births DESC NULLS LAST, bronze_countries.GDP_per_capita DESC NULLS LAST, bronze_countries.Literacy_percent DESC NULLS LAST, bronze_countries.Phones_per_1000 DESC NULLS LAST, bronze_countries.Arable_percent DESC NULLS LAST, bronze_countries.Crops_percent DESC NULLS LAST, bronze_countries.Other_percent DESC NULLS LAST, bronze_countries.Climate DESC NULLS LAST, bronze_countries.Birthrate DESC NULLS LAST, bronze_countries.Deathrate DESC NULLS LAST, bronze_countries.Agriculture DESC NULLS LAST, bronze_countries.Industry DESC NULLS LAST, bronze_countries.Service DESC NULLS LAST) = 1)
SELECT * FROM countries
