"""What the knowledge-base queries return, stated in DuckDB SQL. The tests compare the two."""

WORD_PATTERN = r"'[^\s\x0b\x1c-\x1f\x{85}\p{Z}]+'"
_ENTRY_COLUMNS = "chunk_id, filename, chunk_index, total_chunks, document"


def _chunks_sql(table: str, column: str) -> str:
    return f"""
    SELECT * EXCLUDE ({column}, words, first), (first // 450)::INT AS chunk_index,
           ceil(len(words) / 450)::INT AS total_chunks,
           len(words[first + 1 : first + 500])::INT AS word_count,
           array_to_string(words[first + 1 : first + 500], ' ') AS chunk_text
    FROM (
        SELECT *, unnest(range(0, len(words), 450)) AS first
        FROM (SELECT *, regexp_extract_all({column}, {WORD_PATTERN}) AS words FROM {table})
    )"""


def _entries(saves: str) -> str:
    return f"""
    SELECT filename || '_chunk_' || chunk_index AS chunk_id, filename, chunk_index, total_chunks,
           'From file: ' || filename || chr(10) || chr(10) || chunk_text AS document,
           save_id, saved_at
    FROM ({_chunks_sql(saves, "content")})"""


def _token_counts_sql(table: str, key: str, column: str) -> str:
    return f"""
    SELECT {key}, lower(token) AS token, count(*) AS n,
           sqrt(sum(count(*) * count(*)) OVER (PARTITION BY {key})) AS length
    FROM (SELECT {key}, unnest(regexp_extract_all({column}, '[A-Za-z0-9]+')) AS token FROM {table})
    GROUP BY 1, 2"""


def _hashed_embeddings_sql(table: str, column: str) -> str:
    return f"""
    SELECT *, list_transform(counts, lambda n: if(n = 0, 0, n / length)) AS hashed
    FROM (
        SELECT *, list_transform(
                      range(64), lambda b: len(list_filter(buckets, lambda x: x = b))::DOUBLE
                  ) AS counts,
               sqrt(list_dot_product(counts, counts)) AS length
        FROM (
            SELECT *, list_transform(
                          regexp_extract_all({column}, '[A-Za-z0-9]+'),
                          lambda token: ('0x' || md5(lower(token))[:8])::BIGINT % 64
                      ) AS buckets
            FROM {table}
        )
    )"""


def _valid_embeddings_sql(table: str) -> str:
    return f"""
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding) FROM {table}
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0"""


LATEST_SAVES = """
    (SELECT * FROM saved_files
     QUALIFY row_number() OVER (PARTITION BY filename ORDER BY saved_at DESC, save_id DESC) = 1)"""

CURRENT_FILE_ENTRIES = (
    f"SELECT {_ENTRY_COLUMNS}, save_id FROM ({_entries(LATEST_SAVES)})"
)

CHUNK_DOCUMENTS = _chunks_sql("(SELECT doc_id, text FROM documents)", "text")

CURRENT_FILE_CHUNKS = f"SELECT {_ENTRY_COLUMNS} FROM ({CURRENT_FILE_ENTRIES})"

EMBED_CHUNKS_HASHED = f"""
    SELECT chunk_id, len(buckets)::INT AS token_count, hashed AS embedding
    FROM ({_hashed_embeddings_sql("kb_chunks", "document")})"""

EMBED_REQUEST_TEXTS = f"""
    SELECT request_id, request_text, hashed::FLOAT[] AS embedding
    FROM ({_hashed_embeddings_sql("build_requests", "request_text")})"""

# The rows of ``index_knowledge_base`` apart from their vectors.
UPSERTED_ENTRIES = f"""
    SELECT {_ENTRY_COLUMNS} FROM (({_entries("saved_files")}) UNION ALL BY NAME FROM kb_chunks)
    QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY saved_at DESC, save_id DESC) = 1"""

REINDEX_AND_PRUNE_FILES = f"""
    WITH fresh AS ({CURRENT_FILE_CHUNKS})
    FROM fresh UNION ALL
    SELECT {_ENTRY_COLUMNS} FROM kb_chunks
    ANTI JOIN saved_files USING (filename) ANTI JOIN fresh USING (chunk_id)"""

LIST_INDEXED_FILES = """
    SELECT filename, row_number() OVER (ORDER BY filename) AS row_num, count(*) AS chunk_count
    FROM kb_chunks GROUP BY filename"""

AUDIT_INDEX_FRESHNESS = f"""
    SELECT filename,
           CASE WHEN places IS NULL THEN 'saved' WHEN content IS NULL THEN 'index' ELSE 'both' END
               AS found_in,
           coalesce(len(places), 0) AS indexed_chunks,
           coalesce(ceil(len(regexp_extract_all(content, {WORD_PATTERN})) / 450), stated)::BIGINT
               AS needed_chunks,
           coalesce(len(list_filter(places, lambda place: place >= needed_chunks)), 0)
               AS stale_chunks
    FROM {LATEST_SAVES} FULL JOIN (
        SELECT filename, list(chunk_index) AS places,
               first(total_chunks ORDER BY chunk_index, chunk_id) AS stated
        FROM kb_chunks GROUP BY filename
    ) USING (filename)"""

SCAN_FILE_FOLDERS = f"""
    SELECT filename,
           CASE WHEN ends_with(filename, '_notebook.py') THEN 'notebooks'
                WHEN ends_with(filename, '.yml') THEN 'configs' ELSE 'pipelines' END AS folder,
           content, strlen(content) AS size_bytes
    FROM {LATEST_SAVES}
    WHERE content <> '' AND regexp_full_match(filename, '[A-Za-z0-9][A-Za-z0-9_.-]{{0,199}}')"""

# The similarity of every usable search to every usable chunk.
ALL_SIMILARITIES = f"""
    SELECT query_id, chunk_id, filename,
           round(list_cosine_similarity(q.embedding, c.embedding), 6) AS score
    FROM ({_valid_embeddings_sql("search_queries")}) q, ({_valid_embeddings_sql("kb_chunks")}) c"""

SEARCH_TOP_K = f"""
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id)::INT AS hit_rank,
           chunk_id, filename, score
    FROM ({ALL_SIMILARITIES}) QUALIFY hit_rank <= 3"""

SEARCH_KNOWLEDGE_BASE = rf"""
    SELECT query_id, count(hit_rank)::INT AS hit_count,
           CASE WHEN NOT EXISTS (FROM kb_chunks)
                    THEN 'Knowledge base is empty. No files indexed yet.'
                WHEN hit_count = 0 THEN 'No relevant documents found.'
                ELSE e'Relevant context from knowledge base:\n\n' || string_agg(
                    '--- Source: ' || filename || e' ---\n' || document || e'\n\n', ''
                    ORDER BY hit_rank)
           END AS context
    FROM search_queries LEFT JOIN ({SEARCH_TOP_K}) USING (query_id)
    LEFT JOIN kb_chunks USING (chunk_id, filename)
    GROUP BY query_id"""

SEARCH_SAVED_FILES_BY_TEXT = f"""
    WITH chunks AS ({CURRENT_FILE_ENTRIES}),
    asked AS ({_token_counts_sql("search_queries", "query_id", "query_text")}),
    stored AS ({_token_counts_sql("chunks", "chunk_id", "document")}),
    matched AS (
        SELECT query_id, chunk_id, round(sum(a.n * s.n) / (a.length * s.length), 6) AS similarity
        FROM asked a JOIN stored s USING (token) GROUP BY query_id, chunk_id, a.length, s.length
    ), scored AS (
        SELECT query_id, chunk_id, coalesce(similarity, 0) AS score
        FROM (SELECT query_id, chunk_id FROM (SELECT DISTINCT query_id FROM asked), chunks)
        LEFT JOIN matched USING (query_id, chunk_id)
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id)::INT AS hit_rank,
           chunk_id, score
    FROM scored QUALIFY hit_rank <= 3"""
