WITH RECURSIVE reached AS (
    SELECT station_id, station_id AS other FROM located
    UNION
    SELECT reached.station_id, neighbour FROM reached JOIN nearby ON nearby.station_id = reached.other
)
SELECT station_id, min(other) AS market_id, count(*) AS market_size FROM reached GROUP BY station_id
