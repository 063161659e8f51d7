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
q AS (SELECT series_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM net GROUP BY series_id)
SELECT q.series_id, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(n.value) FILTER (WHERE n.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(n.value) FILTER (WHERE n.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE n.value < q.q1 - 1.5 * (q.q3 - q.q1) OR n.value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM net n JOIN q USING (series_id)
GROUP BY q.series_id, q.q1, q.median, q.q3
