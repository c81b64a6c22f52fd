SELECT own.station_id, own.fuel_type, own.price, count(other.nanos) AS neighbours,
    count(*) FILTER (other.nanos < own.nanos) AS cheaper_neighbours, avg(other.price) AS neighbour_mean,
    first(other.station_id ORDER BY other.nanos NULLS LAST, other.station_id) AS cheapest_neighbour
FROM prices_on_display own
JOIN located ON located.station_id = own.station_id
LEFT JOIN nearby ON nearby.station_id = own.station_id
LEFT JOIN prices_on_display other ON other.station_id = nearby.neighbour AND other.fuel_type = own.fuel_type
GROUP BY own.station_id, own.fuel_type, own.price
