-- The Kaplan-Meier curve of each cohort as of 2025-01-01.
WITH lives AS (
    SELECT year(first_seen_at)::INTEGER AS cohort_year, deleted_at,
           (coalesce(deleted_at::DATE, DATE '2025-01-01') - first_seen_at::DATE)::INTEGER AS age_days
    FROM fileset_inventory
), deletions AS (
    SELECT cohort_year, age_days, count(*) AS deleted
    FROM lives WHERE deleted_at IS NOT NULL AND age_days >= 0 GROUP BY ALL
), risks AS (
    SELECT deletions.cohort_year, deletions.age_days, count(*) AS at_risk, deleted
    FROM deletions JOIN lives ON lives.cohort_year = deletions.cohort_year AND lives.age_days >= deletions.age_days
    GROUP BY ALL
)
SELECT *, product(1 - deleted / at_risk) OVER (PARTITION BY cohort_year ORDER BY age_days) AS survival FROM risks
