WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date, period
      ORDER BY fetched_at DESC,
        CASE WHEN isnan(demand) THEN NULL ELSE demand END DESC NULLS LAST,
        CASE WHEN isnan(tcl) THEN NULL ELSE tcl END DESC NULLS LAST,
        CASE WHEN isnan(transmission_loss) THEN NULL ELSE transmission_loss END DESC NULLS LAST,
        CASE WHEN isnan(solar) THEN NULL ELSE solar END DESC NULLS LAST,
        source DESC NULLS LAST) AS rn
    FROM zone_demand) WHERE rn = 1
),
totals AS (
  SELECT series_id, zone, date, period,
    coalesce(CASE WHEN isnan(demand) THEN NULL ELSE demand END, 0)
    + coalesce(CASE WHEN isnan(tcl) THEN NULL ELSE tcl END, 0)
    + coalesce(CASE WHEN isnan(transmission_loss) THEN NULL ELSE transmission_loss END, 0)
    + coalesce(CASE WHEN isnan(solar) THEN NULL ELSE solar END, 0) AS total_demand
  FROM latest
),
fc AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, date, period ORDER BY issued_at DESC, forecast_id DESC) AS rn
  FROM issued_forecasts) WHERE rn = 1),
e AS (SELECT f.series_id, f.date, t.total_demand AS actual, t.total_demand - f.predicted_demand AS error
      FROM fc f LEFT JOIN totals t ON t.series_id = f.series_id AND t.date = f.date AND t.period = f.period)
SELECT series_id, count(*) AS forecasts, count(error) AS matched, min(date) AS first_date, max(date) AS last_date,
  sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
  avg(abs(error) / abs(actual)) FILTER (WHERE error IS NOT NULL AND actual <> 0) AS mape
FROM e GROUP BY series_id
