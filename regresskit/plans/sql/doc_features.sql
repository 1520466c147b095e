-- Four text statistics and the log-length label per document.
WITH base AS (
  SELECT doc_id, text, n_chars, regexp_extract_all(text, '[^ \t\r\n]+') AS tokens
  FROM documents
  WHERE text IS NOT NULL AND n_chars IS NOT NULL AND n_chars > 0
)
SELECT doc_id,
       ln(len(tokens)) AS ln_tokens,
       len(list_distinct(tokens)) / len(tokens) AS uniq_ratio,
       ln(length(text) - length(replace(text, chr(10), '')) + 1) AS ln_lines,
       (length(text) - length(regexp_replace(text, '[0-9]', '', 'g'))) / length(text) AS digit_ratio,
       ln(n_chars) AS ln_chars
FROM base
WHERE len(tokens) > 0
