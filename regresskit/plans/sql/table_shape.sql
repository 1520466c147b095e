-- Stored rows, distinct records, distinct articles and columns.
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT record_id)::BIGINT AS n_records,
       count(DISTINCT article_id)::BIGINT AS n_articles, 65::INTEGER AS n_cols
FROM articles
