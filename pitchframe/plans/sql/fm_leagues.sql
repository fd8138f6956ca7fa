-- The registered leagues in the fm catalogue.
SELECT * EXCLUDE (sourceName) FROM fm_catalog WHERE league IS NOT NULL
