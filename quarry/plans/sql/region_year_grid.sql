-- Units per region and order year over every region and year.
WITH countries AS (
  SELECT Country, Currency, Name, Region, Population, Area_sq_mi, Pop_Density_per_sq_mi, Coastline_coast_per_area_ratio, Net_migration, Infant_mortality_per_1000_births, GDP_per_capita, Literacy_percent, Phones_per_1000, Arable_percent, Crops_percent, Other_percent, Climate, Birthrate, Deathrate, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Agriculture, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS Agriculture, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Industry, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS Industry, CASE WHEN regexp_matches(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', ''), '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(regexp_replace(regexp_replace(regexp_replace(Service, '\s', '', 'g'), ',', '.', 'g'), '%$', '') AS DOUBLE) END AS Service
  FROM bronze_countries WHERE Country IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Country ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          bronze_countries.Currency DESC NULLS LAST, bronze_countries.Name DESC NULLS LAST, bronze_countries.Region DESC NULLS LAST, bronze_countries.Population DESC NULLS LAST, bronze_countries.Area_sq_mi DESC NULLS LAST, bronze_countries.Pop_Density_per_sq_mi DESC NULLS LAST, bronze_countries.Coastline_coast_per_area_ratio DESC NULLS LAST, bronze_countries.Net_migration DESC NULLS LAST, bronze_countries.Infant_mortality_per_1000_births DESC NULLS LAST, bronze_countries.GDP_per_capita DESC NULLS LAST, bronze_countries.Literacy_percent DESC NULLS LAST, bronze_countries.Phones_per_1000 DESC NULLS LAST, bronze_countries.Arable_percent DESC NULLS LAST, bronze_countries.Crops_percent DESC NULLS LAST, bronze_countries.Other_percent DESC NULLS LAST, bronze_countries.Climate DESC NULLS LAST, bronze_countries.Birthrate DESC NULLS LAST, bronze_countries.Deathrate DESC NULLS LAST, bronze_countries.Agriculture DESC NULLS LAST, bronze_countries.Industry DESC NULLS LAST, bronze_countries.Service DESC NULLS LAST) = 1),
orders AS (
  SELECT OrderId, CustomerId, CAST(try_strptime(regexp_extract(regexp_replace("Date", '^\s+|\s+$', '', 'g'), '^(\d{4}-\d{2}-\d{2})([T ].*)?$', 1), '%Y-%m-%d') AS DATE) AS "Date"
  FROM bronze_orders WHERE OrderId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY OrderId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          CustomerId DESC NULLS LAST, bronze_orders."Date" DESC NULLS LAST) = 1),
sales AS (
  SELECT SaleId, OrderId, ProductId, Quantity FROM bronze_sales WHERE SaleId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SaleId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          OrderId DESC NULLS LAST, ProductId DESC NULLS LAST, Quantity DESC NULLS LAST) = 1),
products AS (
  SELECT ProductId, Name, ManufacturedCountry, WeightGrams FROM bronze_products WHERE ProductId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ProductId ORDER BY _batch_id DESC, _ingested_at DESC, _source_file DESC,
          Name DESC NULLS LAST, ManufacturedCountry DESC NULLS LAST, WeightGrams DESC NULLS LAST) = 1)
, r AS (SELECT DISTINCT Region FROM countries WHERE Region IS NOT NULL),
y AS (SELECT DISTINCT year("Date") AS year FROM orders WHERE "Date" IS NOT NULL),
f AS (SELECT c.Region, year(o."Date") AS year, sum(s.Quantity) AS units
      FROM sales s JOIN orders o ON s.OrderId = o.OrderId JOIN products p ON s.ProductId = p.ProductId
      JOIN countries c ON p.ManufacturedCountry = c.Country WHERE o."Date" IS NOT NULL AND c.Region IS NOT NULL GROUP BY 1, 2)
SELECT r.Region, CAST(y.year AS INTEGER) AS year, CAST(coalesce(f.units, 0) AS BIGINT) AS units
FROM r CROSS JOIN y LEFT JOIN f ON f.Region = r.Region AND f.year = y.year
