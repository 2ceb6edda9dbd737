-- with: facts
SELECT * FROM fact_shipments
