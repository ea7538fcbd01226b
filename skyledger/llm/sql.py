"""DuckDB statements that say plainly what some of the text queries return. The tests hold the queries against them."""

from skyledger.llm.rule_ledger import INSULTS

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

RULE_VERDICTS = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT number, place, word, lag(word) OVER ordered AS before,
           word || ' ' || lead(word, 1) OVER ordered || ' ' || lead(word, 2) OVER ordered
                || ' ' || lead(word, 3) OVER ordered || ' ' || lead(word, 4) OVER ordered AS five
    FROM (SELECT number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ordered AS (PARTITION BY number ORDER BY place)
), repeats AS (
    SELECT number, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT number, place FROM placed QUALIFY count(five) OVER (PARTITION BY number, five) > 1),
         unnest(range(place, place + 5)) AS places(covered)
    GROUP BY number
), tallies AS (
    SELECT number, count(*) FILTER (word = before) AS n_stutters,
           count(*) FILTER (lower(trim(word, '.,;:!?"''()')) IN {INSULTS}) AS n_insults
    FROM placed GROUP BY number
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines,
           len(list_filter(lines, lambda line: NOT regexp_matches(line, '[.!?"''”»)。][ \t\r]*$'))) AS n_open_lines,
           length(regexp_replace(body, '[^\p{{L}}\p{{M}}]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           coalesce(n_stutters, 0) AS n_stutters, coalesce(n_insults, 0) AS n_insults
    FROM split LEFT JOIN repeats USING (number) LEFT JOIN tallies USING (number)
), ledger AS (
    SELECT *, (n_words < 10)::BIGINT
              + 2 * (100 * n_repeat_words > 20 * n_words)::INT
              + 4 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
              + 8 * (100 * n_symbols > 10 * n_words)::INT
              + 16 * (100 * n_dup_lines > 50 * n_lines)::INT
              + 32 * (100 * n_letters < 50 * word_chars)::INT
              + 64 * (100 * n_capitals > 50 * n_letters)::INT
              + 128 * (100 * n_stutters > 30 * n_words)::INT
              + 256 * (n_insults >= 2 AND 100 * n_insults >= n_words)::INT
              + 512 * (100 * n_open_lines > 80 * n_lines)::INT AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, (failed & 3) <> 0 AS base_failed,
       (failed & 511) = 0 AS kept, n_lines, n_open_lines, n_letters, n_capitals, n_stutters, n_insults, failed,
       'v3' AS policy
FROM ledger
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS shared
    FROM shingles own JOIN shingles other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT common.doc_id, other_id
    FROM common JOIN sizes own ON own.doc_id = common.doc_id JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * shared >= 80 * (own.n_shingles + other.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
