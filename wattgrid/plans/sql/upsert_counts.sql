WITH k AS (SELECT DISTINCT series_id, date, period, CAST(timezone('UTC', fetched_at) AS DATE) AS batch_date
           FROM zone_demand),
f AS (SELECT *, min(batch_date) OVER (PARTITION BY series_id, date, period) AS first_batch FROM k)
SELECT batch_date, count(*) FILTER (WHERE batch_date = first_batch) AS rows_added,
  count(*) FILTER (WHERE batch_date <> first_batch) AS rows_updated
FROM f GROUP BY batch_date
