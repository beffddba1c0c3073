WITH daily AS ${daily_application_usage},
trended AS (
    SELECT d.application, d.day, d.total_time, if(count(*) = 7, avg(n.total_time), NULL) AS trend
    FROM daily d JOIN daily n ON d.application = n.application AND abs(d.day - n.day) <= 3
    GROUP BY ALL
)
SELECT *, avg(total_time - trend) OVER (PARTITION BY application, isodow(day)) AS weekday_effect,
       total_time - weekday_effect AS adjusted
FROM trended
