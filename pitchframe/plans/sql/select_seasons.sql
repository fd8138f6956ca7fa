-- The core sw matches of the followed seasons.
SELECT * FROM sw_matches_core WHERE season IN ('2023-2024', '2024')
