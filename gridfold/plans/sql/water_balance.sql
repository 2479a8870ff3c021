WITH balances AS (
    SELECT zone_type, id, date, rain.value - demand.value AS balance
    FROM observed AS rain JOIN observed AS demand USING (zone_type, id, date)
    WHERE rain.variable = 'pr' AND demand.variable = 'etr'
)
SELECT *, if(count(*) OVER last_3 = 3, sum(balance) OVER last_3, NULL) AS balance_3,
       if(count(*) OVER last_12 = 12, sum(balance) OVER last_12, NULL) AS balance_12
FROM balances
WINDOW last_3 AS (PARTITION BY zone_type, id ORDER BY date RANGE INTERVAL 2 MONTH PRECEDING),
       last_12 AS (PARTITION BY zone_type, id ORDER BY date RANGE INTERVAL 11 MONTH PRECEDING)
