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
hol AS (SELECT DISTINCT holiday_date FROM public_holidays),
cp AS (SELECT year, quarter, period, max(tcq_weekday) AS w, max(tcq_weekend_ph) AS e
       FROM contract_period GROUP BY year, quarter, period),
nd AS (
  SELECT t.series_id, t.date, t.period, t.total_demand,
    CASE WHEN isodow(t.date) >= 6 OR h.holiday_date IS NOT NULL THEN cp.e ELSE cp.w END / 1000.0 AS tcq
  FROM totals t
  LEFT JOIN hol h ON h.holiday_date = t.date
  LEFT JOIN cp ON cp.year = year(t.date) AND cp.quarter = quarter(t.date) AND cp.period = t.period
),
net AS (SELECT series_id, date, period, total_demand - tcq AS value FROM nd WHERE total_demand - tcq IS NOT NULL),
pos AS (SELECT series_id, value, row_number() OVER (PARTITION BY series_id ORDER BY date, period) AS i FROM net),
lags AS (SELECT unnest(generate_series(1, 1599)) AS k),
pairs AS (SELECT a.series_id, l.k, a.value AS x, b.value AS y
          FROM pos a JOIN lags l ON true JOIN pos b ON b.series_id = a.series_id AND b.i = a.i + l.k),
acf AS (SELECT series_id, k AS lag,
          CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
               THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS acf
        FROM pairs GROUP BY series_id, k),
ranked AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY acf DESC, lag) AS r
           FROM acf WHERE lag > 10 AND acf IS NOT NULL)
SELECT series_id, CAST(lag AS INTEGER) AS best_lag, acf AS best_acf FROM ranked WHERE r = 1
