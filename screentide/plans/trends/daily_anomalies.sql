WITH daily AS ${daily_application_usage}
SELECT d.application, d.day, d.total_time, median(h.total_time::DOUBLE) AS baseline,
       mad(h.total_time::DOUBLE) AS spread, (d.total_time - baseline) / spread AS score
FROM daily d JOIN daily h ON d.application = h.application AND d.day - h.day BETWEEN 1 AND 28
GROUP BY d.application, d.day, d.total_time
HAVING count(*) >= 14 AND spread > 0 AND abs(d.total_time - baseline) > 5 * spread
