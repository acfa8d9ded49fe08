WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, place
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS place FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place:place + 4]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS words
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(split.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
