-- with: dim_date
SELECT * FROM dim_date
