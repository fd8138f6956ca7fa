-- Video reviews, with a placeholder for matches that have no list of them.
SELECT * EXCLUDE (matchStatus, placeholder) FROM sw_review_rows
