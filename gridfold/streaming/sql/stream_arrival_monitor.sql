SELECT variable, date_trunc('week', received_at)::DATE AS week_start, count(*) AS readings,
       count(*) - count(value) AS missing_readings, count(*) FILTER (received_at::DATE - date > 7) AS late_readings,
       max(received_at::DATE - date)::INTEGER AS longest_delay, max(date) AS newest_day
FROM readings
GROUP BY ALL
