"""Brute-force DuckDB reference implementations of selected queries, run against the ``documents`` view."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

HOST_QUALITY_RULES = rf"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS content
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
         range(3) steps(step)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR n_symbols > 0.2::DOUBLE * n_words OR word_chars > 15 * n_words AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS trials, sum(failed::INT) AS failures,
           (sum(failures) OVER () + 1) / (sum(trials) OVER () + 2) AS mean
    FROM judged WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT sum((failures / trials - mean) ** 2 - mean * (1 - mean) / trials) AS excess,
           CASE WHEN excess > 0 THEN least(greatest(sum(mean * (1 - mean) * (1 - 1 / trials)) / excess - 1, 2), 1000)
                ELSE 1000 END AS strength
    FROM hosts WHERE trials > 1
), rates AS (
    SELECT source, (failures + strength * mean) / (trials + strength) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND coalesce(host_failure_rate <= 0.6, true) AS kept, host_failure_rate
FROM judged LEFT JOIN rates USING (source)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS place,
           unnest(list_transform(range(1, len(words) - 33), lambda i: md5(array_to_string(words[i:i + 34], ' '))))
           AS content
    FROM texts
), repeated AS (
    SELECT doc_id, place, content FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), marked AS (
    SELECT doc_id, place, word,
           count(content) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 0 AS covered
    FROM (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM texts)
    LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')))
           AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT shared.doc_id, other
    FROM (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) shared
    JOIN sizes own ON own.doc_id = shared.doc_id JOIN sizes others ON others.doc_id = other
    WHERE 100 * overlap >= 90 * (own.n_shingles + others.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles,
       (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""
