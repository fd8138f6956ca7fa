-- The registered competitions in the sw catalogue.
SELECT * EXCLUDE (sourceName) FROM sw_catalog WHERE league IS NOT NULL
