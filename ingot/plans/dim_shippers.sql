-- with: dim_shippers
SELECT * FROM dim_shippers
