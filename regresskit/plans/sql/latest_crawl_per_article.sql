-- Each article's latest crawl, ties broken by the larger record_id.
SELECT * FROM articles
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY crawled_at DESC, record_id DESC) = 1
