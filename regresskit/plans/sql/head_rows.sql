-- First five rows by crawl time, then record_id.
SELECT row_number() OVER (ORDER BY crawled_at, record_id)::INTEGER AS rank, *
FROM articles
ORDER BY crawled_at, record_id
LIMIT 5
