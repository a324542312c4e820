-- The customers who have two valid coordinates.
SELECT customer_id, north.ticks AS north, east.ticks AS east, north.ticks / 1e5 AS lat, east.ticks / 1e5 AS lon
FROM full_view
JOIN written_degrees north ON north.written = latitude AND north.size <= 90
JOIN written_degrees east ON east.written = longitude AND east.size <= 180
