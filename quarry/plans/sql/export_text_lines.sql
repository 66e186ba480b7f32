-- Each product row as one comma-separated line.
SELECT concat_ws(', ', CAST(ProductId AS VARCHAR), Name, ManufacturedCountry, CAST(WeightGrams AS VARCHAR)) AS value FROM bronze_products
