-- Files and bytes per number of binary digits of the size.
WITH classes AS (
    SELECT coalesce(CASE WHEN size > 0 THEN length(bin(size)) ELSE sign(size) END, -2)::INTEGER AS size_class,
           count(*) AS files, sum(greatest(size, 0))::BIGINT AS total_bytes
    FROM originalfile
    GROUP BY ALL
)
SELECT *, (sum(files) OVER upwards)::BIGINT AS cumulative_files,
       (sum(total_bytes) OVER upwards)::BIGINT AS cumulative_bytes
FROM classes
WINDOW upwards AS (ORDER BY size_class)
