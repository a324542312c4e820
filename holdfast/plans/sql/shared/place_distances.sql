-- The great-circle distance between every two distinct places.
WITH places AS (SELECT DISTINCT north, east, lat FROM positions)
SELECT a.north, a.east, b.north AS other_north, b.east AS other_east,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(abs(a.north - b.north) / 1e5) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat))
             * pow(sin(radians(least(abs(a.east - b.east), 36000000 - abs(a.east - b.east)) / 1e5) / 2), 2)))) AS km
FROM places a, places b
