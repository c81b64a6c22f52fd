SELECT *,
    CASE WHEN nom = usual_nom THEN 'usual'
        WHEN replace(lower(nfc_normalize(nom)), ' ', '') = replace(lower(nfc_normalize(usual_nom)), ' ', '')
        THEN 'spelling' ELSE 'conflict' END AS relation
FROM (
    SELECT id, nom, count(*) AS observations,
        first_value(nom) OVER (PARTITION BY id ORDER BY count(*) DESC, nom) AS usual_nom
    FROM price_updates WHERE id IS NOT NULL AND nom IS NOT NULL GROUP BY id, nom
)
