"""DuckDB reference queries used by the tests to validate the corpus jobs."""

# Reference query for the leading columns of quality_verdicts.
TEXT_MEASURES = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS covered_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

# Reference query for the leading columns of license_labels.
LICENSE_MENTIONS = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM parts),
labelled AS (
    SELECT doc_id, place,
        CASE
            WHEN word IN ('mit', 'apache') AND lead(word) OVER own = 'license' THEN word
            WHEN word = 'general' AND lead(word) OVER own = 'public' AND lead(word, 2) OVER own = 'license' THEN 'gpl'
        END AS label
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
mentions AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM labelled WHERE label IS NOT NULL GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
    coalesce(labels, '') AS base_labels
FROM parts LEFT JOIN mentions USING (doc_id)
"""
