-- Each group's added and accumulated bytes in every month.
-- uses: sized_filesets
WITH imports AS (SELECT *, date_trunc('month', imported_at) AS month FROM sized_filesets WHERE imported_at IS NOT NULL),
calendar AS (
    SELECT group_id, unnest(generate_series(min(month), (SELECT max(month) FROM imports), INTERVAL 1 MONTH)) AS month
    FROM imports
    GROUP BY group_id
), months AS (
    SELECT calendar.group_id, calendar.month::DATE AS month, count(fileset_id) AS filesets,
           coalesce(sum(total_bytes), 0)::BIGINT AS added_bytes
    FROM calendar
    LEFT JOIN imports ON imports.group_id IS NOT DISTINCT FROM calendar.group_id AND imports.month = calendar.month
    GROUP BY ALL
)
SELECT *, (sum(added_bytes) OVER by_month)::BIGINT AS cumulative_bytes,
       lag(added_bytes, 12) OVER by_month AS year_ago_added_bytes
FROM months
WINDOW by_month AS (PARTITION BY group_id ORDER BY month)
