SELECT file_date, count(*) AS total,
    count(*) FILTER (reason = 'incomplete') AS incomplete,
    count(*) FILTER (reason <> 'incomplete') AS malformed,
    count(*) FILTER (reason IS NULL AND nanos IS NULL) AS unpriced,
    count(nanos) FILTER (reason IS NULL AND date = file_date) AS same_day,
    count(nanos) FILTER (reason IS NULL AND date < file_date) AS earlier_day,
    count(nanos) FILTER (reason IS NULL AND date > file_date) AS later_day,
    count(*) - count(DISTINCT (station_id, nom, id, maj, valeur)) AS repeats,
    count(DISTINCT station_id) AS stations
FROM classified GROUP BY file_date
