WITH present AS (
  SELECT DISTINCT series_id, (date - DATE '1970-01-01') * 48 + period - 1 AS slot FROM zone_demand),
bounds AS (SELECT series_id, min(slot) AS lo, max(slot) AS hi FROM present GROUP BY series_id),
expected AS (SELECT series_id, unnest(generate_series(lo, hi)) AS slot FROM bounds)
SELECT e.series_id, CAST(DATE '1970-01-01' + CAST(floor(e.slot / 48) AS INTEGER) AS DATE) AS date,
  CAST(e.slot % 48 + 1 AS INTEGER) AS period
FROM expected e ANTI JOIN present p ON p.series_id = e.series_id AND p.slot = e.slot
