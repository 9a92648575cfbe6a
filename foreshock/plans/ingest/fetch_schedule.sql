WITH runs AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2025-08-15', INTERVAL 1 DAY))::DATE AS run_date
),
seen AS (
    SELECT DISTINCT 'market' AS source, fetched_at::DATE AS fetched_on, bar_time::DATE AS mark FROM price_bars
    UNION
    SELECT 'sentiment', fetched_at::DATE, fetched_at::DATE FROM feed_entries
),
marks AS (
    SELECT source, run_date, coalesce(found, run_date - fallback_days) AS watermark, found IS NULL AS used_fallback
    FROM runs, (VALUES ('market', 730), ('sentiment', 7)) AS kinds (source, fallback_days),
         LATERAL (SELECT max(mark) AS found FROM seen WHERE seen.source = kinds.source AND fetched_on < run_date)
)
SELECT source, run_date, watermark,
       CASE source WHEN 'market' THEN watermark - 3
                   ELSE run_date - greatest(1, least(30, run_date - watermark + 1))::INT END AS fetch_from,
       used_fallback
FROM marks
