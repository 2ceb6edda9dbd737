-- with: cleansed_orders
-- Every day from the first of the month of the earliest order to the latest order.
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
           monthname(d) AS month_name, CAST(weekofyear(d) AS INTEGER) AS week, dayname(d) AS day_of_week,
           CAST(day(d) AS INTEGER) AS day, dayofweek(d) IN (0, 6) AS is_weekend, day(d) = 1 AS is_first_day_of_month,
           CAST(d AS DATE) = last_day(d) AS is_last_day_of_month
    FROM (SELECT unnest(generate_series(CAST(date_trunc('month', min(order_date)) AS TIMESTAMP),
                                        CAST(max(order_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
          FROM cleansed_orders HAVING min(order_date) IS NOT NULL)
)
