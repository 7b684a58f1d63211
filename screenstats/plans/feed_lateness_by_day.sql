-- Deliveries, late deliveries (over an hour) and the largest delay per UTC day of arrival.
WITH d AS (SELECT DISTINCT updateId, updatedAt, receivedAt FROM rating_updates)
SELECT CAST(timezone('UTC', receivedAt) AS DATE) AS day, count(*) AS deliveries,
       count_if(epoch_us(receivedAt) - epoch_us(updatedAt) > 3600000000)::BIGINT AS late,
       max((epoch_us(receivedAt) - epoch_us(updatedAt)) / 1000000::DOUBLE) AS max_delay_seconds
FROM d GROUP BY 1
