-- Each group's least-squares line through its monthly imports, continued for twelve months.
-- uses: monthly_storage_growth
WITH lines AS (
    SELECT group_id, max(month) AS last_month, max(x) AS last_x, sum(added_bytes) AS stored_bytes,
           (count(*) * sum(x * added_bytes) - sum(x) * sum(added_bytes)) / (count(*) * sum(x * x) - sum(x) * sum(x))
               AS trend_bytes,
           avg(added_bytes) AS mean_y, avg(x) AS mean_x, unnest(range(1, 13)) AS step
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY month) - 1 AS x FROM monthly_storage_growth)
    GROUP BY group_id
    HAVING count(*) >= 2
), ahead AS (SELECT *, greatest(mean_y + trend_bytes * (last_x + step - mean_x), 0) AS forecast_added_bytes FROM lines)
SELECT group_id, (last_month + to_months(step::INTEGER))::DATE AS month, trend_bytes, forecast_added_bytes,
       stored_bytes + sum(forecast_added_bytes) OVER (PARTITION BY group_id ORDER BY step) AS forecast_total_bytes
FROM ahead
