WITH d AS (SELECT DISTINCT date FROM zone_demand),
hol AS (SELECT DISTINCT holiday_date FROM public_holidays)
SELECT d.date, CAST(year(d.date) AS INTEGER) AS year, CAST(quarter(d.date) AS INTEGER) AS quarter,
  CAST(isodow(d.date) AS INTEGER) AS weekday, h.holiday_date IS NOT NULL AS is_holiday,
  (isodow(d.date) >= 6 OR h.holiday_date IS NOT NULL) AS off_day
FROM d LEFT JOIN hol h ON h.holiday_date = d.date
