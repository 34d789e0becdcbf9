-- Chart page address (base + symbol) and CSV export name ('/' as '_', plus '.csv') per series.
SELECT series_id, 'https://charts.example.test/' || symbol AS url,
       replace(symbol, '/', '_') || '.csv' AS export_name
FROM series
