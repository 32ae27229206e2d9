-- Each document's words, without those in a run of 35 that also starts anywhere else.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM split
), windows AS (
    SELECT *, CASE WHEN position + 34 <= n_words THEN md5(string_agg(word, ' ') OVER following_words) END AS wording
    FROM placed
    WINDOW following_words AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(wording) OVER (PARTITION BY wording) > 1 AS is_repeated FROM windows
), judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING) AS is_removed
    FROM counted
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
