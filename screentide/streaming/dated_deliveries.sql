-- Each delivery with a timestamp once, with its day in Paris.
SELECT DISTINCT *, timezone('Europe/Paris', timezone('UTC', timestamp))::DATE AS day
FROM activity_feed
WHERE timestamp IS NOT NULL
