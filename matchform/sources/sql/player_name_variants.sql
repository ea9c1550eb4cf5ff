-- Spellings that differ from a player's usual name only in case, padding or Unicode form.
WITH spellings AS (
    SELECT variant, count(*) AS appearances
    FROM (SELECT unnest([winner_name, loser_name]) AS variant FROM match_log)
    WHERE variant IS NOT NULL
    GROUP BY ALL
)
SELECT variant, appearances, first(variant) OVER same_player AS usual_name,
       first(appearances) OVER same_player AS usual_appearances
FROM spellings
WINDOW same_player AS (PARTITION BY lower(nfc_normalize(trim(variant, ' '))) ORDER BY appearances DESC, variant)
QUALIFY variant <> usual_name
