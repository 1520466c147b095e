-- ln(shares) per distinct record; null for null, zero or negative shares.
SELECT DISTINCT ON (record_id) record_id, shares, CASE WHEN shares > 0 THEN ln(shares) END AS nl_shares
FROM articles
