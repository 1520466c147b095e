-- One row per record_id, all columns.
SELECT DISTINCT ON (record_id) * FROM articles
