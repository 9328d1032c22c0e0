"""DuckDB reference SQL for the parts of the corpus queries that plain SQL can express."""

QUALITY_BASE_COUNTS = r"""
    WITH split AS (
        SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
               list_filter(string_split(body, chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
    ), windows AS (
        SELECT doc_id, place, list(word) OVER five AS five_words
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM split)
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), twins AS (
        SELECT doc_id, place FROM windows WHERE len(five_words) = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1
    ), repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS repeated
        FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM twins) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (doc_id)"""

URL_RULE_MATCHES = """
    WITH rules (rule_host, rule_path) AS (
        VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
               ('com', '/fr/'), ('com', '/de/')
    ), parts AS (
        SELECT page_id,
               translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, host, path,
           arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
    FROM parts LEFT JOIN rules
        ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY ALL"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), pairs AS (
        SELECT asked.vec_id AS query_id, other.vec_id,
               list_inner_product(asked.vector, other.vector)::BIGINT AS score
        FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
        WHERE asked.vec_id % 50 = 0
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM pairs QUALIFY rank <= 5"""
