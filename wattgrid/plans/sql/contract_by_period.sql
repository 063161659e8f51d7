WITH s AS (SELECT DISTINCT date, period FROM zone_demand),
hol AS (SELECT DISTINCT holiday_date FROM public_holidays),
cp AS (SELECT year, quarter, period, max(tcq_weekday) AS w, max(tcq_weekend_ph) AS e
       FROM contract_period GROUP BY year, quarter, period),
typed AS (SELECT s.date, s.period, (isodow(s.date) >= 6 OR h.holiday_date IS NOT NULL) AS off_day
          FROM s LEFT JOIN hol h ON h.holiday_date = s.date)
SELECT t.date, t.period, t.off_day, CASE WHEN t.off_day THEN cp.e ELSE cp.w END / 1000.0 AS tcq
FROM typed t LEFT JOIN cp ON cp.year = year(t.date) AND cp.quarter = quarter(t.date) AND cp.period = t.period
