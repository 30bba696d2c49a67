-- Route rows per bus model.
WITH c AS (SELECT bus_model, count(*) AS count FROM clean_bus_routes GROUP BY bus_model)
SELECT CAST(row_number() OVER (ORDER BY count DESC, bus_model) AS INTEGER) AS rank, bus_model, count FROM c
