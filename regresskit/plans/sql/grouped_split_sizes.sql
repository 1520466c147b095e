-- The hash split on article_id: records and articles per side, and the largest article.
WITH valid AS (
  SELECT DISTINCT record_id, article_id FROM articles
  WHERE shares > 0
    AND n_tokens_title IS NOT NULL AND NOT (lower(n_tokens_title::VARCHAR) LIKE '%nan')
    AND n_tokens_content IS NOT NULL AND NOT (lower(n_tokens_content::VARCHAR) LIKE '%nan')
    AND n_unique_tokens IS NOT NULL AND NOT (lower(n_unique_tokens::VARCHAR) LIKE '%nan')
    AND n_non_stop_words IS NOT NULL AND NOT (lower(n_non_stop_words::VARCHAR) LIKE '%nan')
    AND n_non_stop_unique_tokens IS NOT NULL AND NOT (lower(n_non_stop_unique_tokens::VARCHAR) LIKE '%nan')
    AND num_hrefs IS NOT NULL AND NOT (lower(num_hrefs::VARCHAR) LIKE '%nan')
    AND num_self_hrefs IS NOT NULL AND NOT (lower(num_self_hrefs::VARCHAR) LIKE '%nan')
    AND num_imgs IS NOT NULL AND NOT (lower(num_imgs::VARCHAR) LIKE '%nan')
    AND num_videos IS NOT NULL AND NOT (lower(num_videos::VARCHAR) LIKE '%nan')
    AND average_token_length IS NOT NULL AND NOT (lower(average_token_length::VARCHAR) LIKE '%nan')
    AND num_keywords IS NOT NULL AND NOT (lower(num_keywords::VARCHAR) LIKE '%nan')
    AND data_channel_is_lifestyle IS NOT NULL AND NOT (lower(data_channel_is_lifestyle::VARCHAR) LIKE '%nan')
    AND data_channel_is_entertainment IS NOT NULL AND NOT (lower(data_channel_is_entertainment::VARCHAR) LIKE '%nan')
    AND data_channel_is_bus IS NOT NULL AND NOT (lower(data_channel_is_bus::VARCHAR) LIKE '%nan')
    AND data_channel_is_socmed IS NOT NULL AND NOT (lower(data_channel_is_socmed::VARCHAR) LIKE '%nan')
    AND data_channel_is_tech IS NOT NULL AND NOT (lower(data_channel_is_tech::VARCHAR) LIKE '%nan')
    AND data_channel_is_world IS NOT NULL AND NOT (lower(data_channel_is_world::VARCHAR) LIKE '%nan')
    AND kw_max_min IS NOT NULL AND NOT (lower(kw_max_min::VARCHAR) LIKE '%nan')
    AND kw_min_max IS NOT NULL AND NOT (lower(kw_min_max::VARCHAR) LIKE '%nan')
    AND kw_max_max IS NOT NULL AND NOT (lower(kw_max_max::VARCHAR) LIKE '%nan')
    AND kw_avg_max IS NOT NULL AND NOT (lower(kw_avg_max::VARCHAR) LIKE '%nan')
    AND kw_max_avg IS NOT NULL AND NOT (lower(kw_max_avg::VARCHAR) LIKE '%nan')
    AND kw_avg_avg IS NOT NULL AND NOT (lower(kw_avg_avg::VARCHAR) LIKE '%nan')
    AND self_reference_min_shares IS NOT NULL AND NOT (lower(self_reference_min_shares::VARCHAR) LIKE '%nan')
    AND self_reference_max_shares IS NOT NULL AND NOT (lower(self_reference_max_shares::VARCHAR) LIKE '%nan')
    AND self_reference_avg_shares IS NOT NULL AND NOT (lower(self_reference_avg_shares::VARCHAR) LIKE '%nan')
    AND weekday_is_monday IS NOT NULL AND NOT (lower(weekday_is_monday::VARCHAR) LIKE '%nan')
    AND weekday_is_tuesday IS NOT NULL AND NOT (lower(weekday_is_tuesday::VARCHAR) LIKE '%nan')
    AND weekday_is_wednesday IS NOT NULL AND NOT (lower(weekday_is_wednesday::VARCHAR) LIKE '%nan')
    AND weekday_is_thursday IS NOT NULL AND NOT (lower(weekday_is_thursday::VARCHAR) LIKE '%nan')
    AND weekday_is_friday IS NOT NULL AND NOT (lower(weekday_is_friday::VARCHAR) LIKE '%nan')
    AND weekday_is_saturday IS NOT NULL AND NOT (lower(weekday_is_saturday::VARCHAR) LIKE '%nan')
    AND weekday_is_sunday IS NOT NULL AND NOT (lower(weekday_is_sunday::VARCHAR) LIKE '%nan')
    AND is_weekend IS NOT NULL AND NOT (lower(is_weekend::VARCHAR) LIKE '%nan')
    AND lda_00 IS NOT NULL AND NOT (lower(lda_00::VARCHAR) LIKE '%nan')
    AND lda_01 IS NOT NULL AND NOT (lower(lda_01::VARCHAR) LIKE '%nan')
    AND lda_02 IS NOT NULL AND NOT (lower(lda_02::VARCHAR) LIKE '%nan')
    AND lda_03 IS NOT NULL AND NOT (lower(lda_03::VARCHAR) LIKE '%nan')
    AND lda_04 IS NOT NULL AND NOT (lower(lda_04::VARCHAR) LIKE '%nan')
    AND global_subjectivity IS NOT NULL AND NOT (lower(global_subjectivity::VARCHAR) LIKE '%nan')
    AND global_sentiment_polarity IS NOT NULL AND NOT (lower(global_sentiment_polarity::VARCHAR) LIKE '%nan')
    AND global_rate_positive_words IS NOT NULL AND NOT (lower(global_rate_positive_words::VARCHAR) LIKE '%nan')
    AND global_rate_negative_words IS NOT NULL AND NOT (lower(global_rate_negative_words::VARCHAR) LIKE '%nan')
    AND rate_positive_words IS NOT NULL AND NOT (lower(rate_positive_words::VARCHAR) LIKE '%nan')
    AND rate_negative_words IS NOT NULL AND NOT (lower(rate_negative_words::VARCHAR) LIKE '%nan')
    AND avg_positive_polarity IS NOT NULL AND NOT (lower(avg_positive_polarity::VARCHAR) LIKE '%nan')
    AND min_positive_polarity IS NOT NULL AND NOT (lower(min_positive_polarity::VARCHAR) LIKE '%nan')
    AND max_positive_polarity IS NOT NULL AND NOT (lower(max_positive_polarity::VARCHAR) LIKE '%nan')
    AND avg_negative_polarity IS NOT NULL AND NOT (lower(avg_negative_polarity::VARCHAR) LIKE '%nan')
    AND min_negative_polarity IS NOT NULL AND NOT (lower(min_negative_polarity::VARCHAR) LIKE '%nan')
    AND max_negative_polarity IS NOT NULL AND NOT (lower(max_negative_polarity::VARCHAR) LIKE '%nan')
    AND title_subjectivity IS NOT NULL AND NOT (lower(title_subjectivity::VARCHAR) LIKE '%nan')
    AND title_sentiment_polarity IS NOT NULL AND NOT (lower(title_sentiment_polarity::VARCHAR) LIKE '%nan')
    AND abs_title_subjectivity IS NOT NULL AND NOT (lower(abs_title_subjectivity::VARCHAR) LIKE '%nan')
    AND abs_title_sentiment_polarity IS NOT NULL AND NOT (lower(abs_title_sentiment_polarity::VARCHAR) LIKE '%nan')
),
per_article AS (SELECT article_id, count(*) AS records FROM valid GROUP BY article_id),
seeds AS (SELECT range::INTEGER AS seed FROM range(10)),
sides AS (
  SELECT seed, records, ('0x' || substr(md5(seed::VARCHAR || ':' || article_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7 AS train
  FROM per_article CROSS JOIN seeds
)
SELECT seed,
  coalesce(sum(records) FILTER (WHERE train), 0)::BIGINT AS train_records,
  coalesce(sum(records) FILTER (WHERE NOT train), 0)::BIGINT AS test_records,
  count(*) FILTER (WHERE train)::BIGINT AS train_articles,
  count(*) FILTER (WHERE NOT train)::BIGINT AS test_articles,
  (SELECT max(records) FROM per_article)::BIGINT AS largest_article_records
FROM sides GROUP BY seed
