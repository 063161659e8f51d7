SELECT series_id, min(date) AS first_date, max(date) AS last_date,
  CAST(count(DISTINCT date) AS INTEGER) AS distinct_dates,
  CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days,
  CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS INTEGER) AS missing_days
FROM zone_demand GROUP BY series_id
