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
)
SELECT series_id, zone, date, period, demand, tcl, transmission_loss, solar, source, fetched_at FROM latest
