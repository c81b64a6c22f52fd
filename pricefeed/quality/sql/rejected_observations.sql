SELECT station_id, nom, id, maj, valeur, file_date, reason FROM classified WHERE reason IS NOT NULL
