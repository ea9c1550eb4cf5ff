-- Typed matches with their city and estimated day.
SELECT typed.*, target_city, estimated_match_date
FROM typed_matches typed JOIN tournament_cities USING (match_id) JOIN estimated_match_dates USING (match_id)
