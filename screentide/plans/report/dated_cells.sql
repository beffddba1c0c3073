-- Cell means, with the day and the age band that follow from the cell's key.
SELECT timestamp, gender, age, application,
       avg(time_spent) AS mean_time_spent,
       avg(times_opened) AS mean_times_opened,
       avg(notifications_received) AS mean_notifications_received,
       avg(times_opened_after_notification) AS mean_times_opened_after_notifications,
       day, band
FROM ${prepared_activity}
GROUP BY timestamp, gender, age, application, day, band
