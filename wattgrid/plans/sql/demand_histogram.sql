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
st AS (SELECT series_id, min(value) AS lo, max(value) AS hi FROM net GROUP BY series_id),
binned AS (
  SELECT n.series_id,
    CASE WHEN st.hi = st.lo THEN 1 ELSE least(CAST(floor((n.value - st.lo) / ((st.hi - st.lo) / 20)) AS BIGINT) + 1, 20) END AS bin
  FROM net n JOIN st USING (series_id)),
counts AS (SELECT series_id, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT series_id, lo, hi, unnest(generate_series(1, 20)) AS bin FROM st)
SELECT g.series_id, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * ((g.hi - g.lo) / 20) END AS lower,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 20) END AS upper,
  coalesce(c.c, 0) AS count
FROM grid g LEFT JOIN counts c ON c.series_id = g.series_id AND c.bin = g.bin
