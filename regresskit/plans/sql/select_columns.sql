-- record_id and shares of every stored row.
SELECT record_id, shares FROM articles
