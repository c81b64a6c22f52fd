WITH names AS (
    SELECT nom, first(nom) OVER (
        PARTITION BY replace(lower(nfc_normalize(nom)), ' ', '') ORDER BY count(*) DESC, nom
    ) AS usual_name
    FROM accepted GROUP BY nom
)
SELECT usual_name AS fuel_type, date, round_even(sum(nanos) / (count(nanos) * 1e6), 0) / 1000 AS average_price,
    count(*) AS observations, count(DISTINCT nom) AS spellings
FROM accepted JOIN names USING (nom) GROUP BY usual_name, date
