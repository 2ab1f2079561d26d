SELECT collection, count(*) AS documents FROM kpi_collections GROUP BY collection
