"""DuckDB reference queries for the corpus jobs, covering the output columns that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
      FROM documents)
WINDOW copies AS (PARTITION BY lowered)"""

# Sources hit their caps in order of cap / weight. The final allocation per unit weight is the maximum over all stages.
SOURCE_TARGETS = f"""
WITH sizes AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sizes GROUP BY source),
stages AS (
    SELECT (2 * sum(source_size) OVER uncapped - 0.5::DOUBLE * sum(source_size) OVER ()) / sum(weight) OVER uncapped
               AS per_weight
    FROM sources WINDOW uncapped AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM stages)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source"""

BASE_RULE_COUNTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, text FROM documents)),
windows AS (
    SELECT row_key, start, concat_ws(' ', {", ".join(f"lead(word, {offset}) OVER onward" for offset in range(8))}) AS run
    FROM (SELECT row_key, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW onward AS (PARTITION BY row_key ORDER BY start) QUALIFY lead(word, 7) OVER onward IS NOT NULL),
repeats AS (
    SELECT row_key, count(DISTINCT place) AS n_covered
    FROM (SELECT row_key, unnest(range(start, start + 8)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_key, run) > 1))
    GROUP BY row_key)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_key)"""
