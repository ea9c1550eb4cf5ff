-- Typed matches with their arrival time, and the two names in an order that does not depend on who won.
SELECT typed.*, raw.received_at, list_sort([typed.winner_name, typed.loser_name]) AS players
FROM typed_matches typed JOIN match_log raw USING (match_id)
