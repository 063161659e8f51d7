WITH cp AS (SELECT year, quarter, period, max(tcq_weekday) AS w, max(tcq_weekend_ph) AS e
            FROM contract_period GROUP BY year, quarter, period),
first_row AS (SELECT *, row_number() OVER (PARTITION BY year, quarter ORDER BY period) AS rn FROM cp)
SELECT year, quarter, w / 1000.0 AS tcq_weekday_mw, e / 1000.0 AS tcq_weekend_ph_mw FROM first_row WHERE rn = 1
