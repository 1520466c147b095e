-- Every stored row with its record's log-share label.
WITH labels AS (
  SELECT DISTINCT ON (record_id) record_id, CASE WHEN shares > 0 THEN ln(shares) END AS nl_shares FROM articles
)
SELECT a.record_id, a.article_id, a.shares, l.nl_shares
FROM articles a JOIN labels l USING (record_id)
