import hashlib
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from onnxruntime import InferenceSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showtally.functions.text import words
from showtally.retrieval import search
from showtally.retrieval.cells import IvfIndex
from showtally.retrieval.chunking import ChunkingConfig, chunk_texts
from showtally.retrieval.embedding import HashingEmbedder, SentenceModel, embed_text
from showtally.retrieval.index import KnowledgeIndex
from showtally.retrieval.queries import approx_search_top_k, embed_chunks_semantic
from showtally.retrieval.terms import compute_hashed_counts
from showtally.settings import BROADCAST_BYTES, BROADCAST_VECTORS, overridden
from showtally.sources.file_tree import save_files, scan_text_corpus
from showtally.sources.folders import Folder
from showtally.sources.tables import load
from tests.support import Stopped, make_df, stop, tuples, write_tables


def make_text(word_count: int) -> str:
    return " ".join(f"w{n}" for n in range(word_count))


def compute_embeddings(spark, texts, embedder) -> np.ndarray:
    embedded_df = embed_text(
        make_df(spark, "n int, text string", enumerate(texts)), "text", embedder
    )
    return np.array([vector for _, vector in tuples(embedded_df, "n", "embedding")])


def test_chunks_overlap_and_keep_redundant_trailing_chunk(spark):
    chunk_lengths = {
        0: [],
        450: [450],
        451: [451, 1],
        500: [500, 50],
        1000: [500, 500, 100],
    }
    texts_df = make_df(
        spark,
        "size int, text string",
        [(size, make_text(size)) for size in chunk_lengths],
    )
    assert tuples(chunk_texts(texts_df, "text")) == [
        (
            size,
            i,
            len(counts),
            count,
            " ".join(make_text(size).split()[450 * i :][:500]),
        )
        for size, counts in chunk_lengths.items()
        for i, count in enumerate(counts)
    ]


def test_word_splitting_matches_python_str_split(spark):
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    text = "x".join(characters)
    assert (
        make_df(spark, "text string", [(text,)]).select(words("text")).first()[0]
        == text.split()
    )


@pytest.mark.parametrize("overlap", [-1, 10, 11])
def test_rejects_out_of_range_chunk_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        ChunkingConfig(10, overlap)


def test_hashing_embedder_counts_tokens_ignoring_case_and_order(spark):
    expected = np.zeros(16)
    for token in (b"a", b"a", b"b7"):
        expected[int(hashlib.md5(token).hexdigest()[:8], 16) % 16] += 1
    vectors = compute_embeddings(
        spark, ["a b7 a", "B7-Aéa", "é!", None], HashingEmbedder(16)
    )
    assert np.allclose(vectors[:2], expected / np.linalg.norm(expected))
    assert not vectors[2:].any()


def test_sentence_model_encodes_all_windows_with_special_tokens_and_masks_padding(
    spark, datasets
):
    model = SentenceModel.from_table(
        load(spark, datasets["odd"], "sentence_models"), batch_size=5
    )
    onnx_session = InferenceSession(model.network)
    tokenizer = Tokenizer.from_str(model.tokenizer_json)
    cls_id, sep_id = map(tokenizer.token_to_id, ("[CLS]", "[SEP]"))

    def embed_unbatched(text: str | None) -> np.ndarray:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        total = 0
        for start in range(0, max(len(token_ids), 1), 126):
            window = np.array([[cls_id, *token_ids[start : start + 126], sep_id]])
            ones = np.ones_like(window)
            inputs = {
                "input_ids": window,
                "attention_mask": ones,
                "token_type_ids": ones - 1,
            }
            total += onnx_session.run(None, inputs)[0][0].sum(axis=0)
        return total / np.linalg.norm(total)

    texts = [
        "plays " * 400 + "churn " * 50,
        "Daily minutes",
        "minutes daily",
        "É日",
        "",
        None,
    ]
    expected = [embed_unbatched(text) for text in texts]
    assert np.allclose(compute_embeddings(spark, texts, model), expected, atol=1e-5)


def test_missing_sentence_model_raises(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with pytest.raises(ValueError, match="no sentence model"):
        embed_chunks_semantic(spark, data_dir)
    with pytest.raises(FileNotFoundError, match="has no model.onnx"):
        embed_chunks_semantic(spark, data_dir, model_dir=data_dir)


class TestKnowledgeIndex:
    @pytest.fixture
    def index(self, spark, tmp_path):
        index = KnowledgeIndex(spark, str(tmp_path), chunking=ChunkingConfig(4, 1))
        index.upsert_saves(self.saves(spark, a=9, b=1))
        return index

    @staticmethod
    def saves(spark, **word_counts):
        rows = [
            (1, 1, name, make_text(count), "2024-01-01")
            for name, count in word_counts.items()
        ]
        return make_df(spark, "saved_files", rows)

    def test_upsert_keeps_stale_chunks_of_shortened_file(self, spark, index):
        for _ in range(2):
            index.upsert_saves(self.saves(spark, a=2, b=0))
            entries = tuples(index.read(), "chunk_id", "total_chunks")
            assert dict(entries) == {
                "a_chunk_0": 1,
                "a_chunk_1": 3,
                "a_chunk_2": 3,
                "b_chunk_0": 1,
            }
            assert len(entries) == 4

    def test_replace_files_removes_stale_chunks_atomically(
        self, spark, index, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(Folder, "add_note", stop)
            index.replace_files(self.saves(spark, a=2, b=0))
        assert index.read().count() == 4
        for _ in range(2):
            index.replace_files(self.saves(spark, a=2, b=0))
            assert tuples(index.read(), "document") == [("From file: a\n\nw0 w1",)]

    @pytest.mark.parametrize(
        "limit", [(BROADCAST_VECTORS, 40), (BROADCAST_BYTES, 20_000)]
    )
    def test_results_match_with_and_without_broadcast(self, spark, index, limit):
        index.upsert_saves(self.saves(spark, long=900))
        query_rows = [(n, f"w{n} w{7 * n} w{n + 400}") for n in range(100)]
        queries_df = make_df(spark, "query_id bigint, query_text string", query_rows)
        broadcast_results = tuples(index.answer(queries_df))
        setting, value = limit
        with overridden(spark, {setting.key: str(value)}):
            assert tuples(index.answer(queries_df)) == broadcast_results

    def test_rejects_mismatched_embedding_model(self, spark, index, tmp_path):
        with pytest.raises(
            ValueError, match="md5-token-counts-64, not from md5-token-counts-8"
        ):
            KnowledgeIndex(spark, str(tmp_path), HashingEmbedder(8))


def test_search_handles_fewer_than_k_chunks_and_empty_index(spark, any_limits):
    entries = [("x", "f", 0, 2, "far", [-1, 0]), ("y", "g", 1, 2, "near", [3, 0])]
    chunks_df = make_df(spark, "kb_chunks", entries)
    queries_df = make_df(spark, "search_queries", [(1, "", [1, 0]), (2, "", [0, 0])])

    def retrieve_contexts(index_df):
        hits_df = search.find_nearest_chunks(index_df, queries_df, dimensions=2)
        return tuples(
            search.assemble_context(index_df, queries_df, hits_df),
            "hit_count",
            "context",
        )

    excerpts = "--- Source: g ---\nnear\n\n--- Source: f ---\nfar\n\n"
    assert retrieve_contexts(chunks_df) == [
        (0, search.NO_HITS_MESSAGE),
        (2, search.CONTEXT_HEADER + excerpts),
    ]
    assert (
        retrieve_contexts(chunks_df.limit(0)) == [(0, search.EMPTY_INDEX_MESSAGE)] * 2
    )


@pytest.mark.parametrize(("noise", "most_scored"), [(0.5, 0.25), (50, 1.0)])
def test_ivf_index_keeps_high_recall_and_scores_few_chunks_on_clustered_data(
    spark, tmp_path, noise, most_scored
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 64))[rng.integers(20, size=20_100)]
    vectors = (vectors + noise * rng.normal(size=vectors.shape)).tolist()
    entries = zip(map(str, range(20_000)), vectors)
    chunks_df = make_df(spark, "chunk_id string, embedding array<float>", entries)
    queries_df = make_df(
        spark, "query_id bigint, embedding array<float>", enumerate(vectors[20_000:])
    )
    IvfIndex(spark, str(tmp_path)).build(chunks_df)

    index = IvfIndex(spark, str(tmp_path))
    exact_df = search.find_nearest_chunks(
        chunks_df.withColumn("filename", F.lit("")), queries_df
    )
    approx_hits = set(tuples(index.search(queries_df), "query_id", "chunk_id"))
    exact_hits = set(tuples(exact_df, "query_id", "chunk_id"))
    assert len(approx_hits) == 300 and len(approx_hits & exact_hits) >= 0.9 * 300
    assert (
        index.probes(queries_df).agg(F.sum("size")).first()[0]
        <= most_scored * 20_000 * 100
    )


def test_reuses_persisted_ivf_index(spark, datasets, tmp_path, monkeypatch):
    first_results = tuples(approx_search_top_k(spark, datasets["odd"], str(tmp_path)))
    monkeypatch.setattr(IvfIndex, "build", stop)
    assert (
        tuples(approx_search_top_k(spark, datasets["odd"], str(tmp_path)))
        == first_results
    )


def test_ivf_index_breaks_ties_by_smallest_chunk_id(spark, tmp_path, any_limits):
    entries = [(f"{n:02}", [1.0, 2.0]) for n in range(30)]
    index = IvfIndex(spark, str(tmp_path), dimensions=2)
    index.build(
        make_df(spark, "chunk_id string, embedding array<float>", entries).coalesce(1)
    )
    queries_df = make_df(
        spark, "query_id bigint, embedding array<float>", [(1, [-1.0, -2.0])]
    )
    assert tuples(index.search(queries_df)) == [
        (1, n + 1, f"{n:02}", -1.0) for n in range(3)
    ]


def test_save_files_round_trips_content_and_rejects_unsafe_names(spark, tmp_path):
    safe_files = {
        "a_notebook.py": "\ufeffé\r\n\x00",
        "a.yml": " ",
        "a.gz": "plain",
        "empty.sql": "",
    }
    safe_files |= {"a._COPYING_": "é", "empty._COPYING_": ""}
    unsafe_names = ["../a.sql", ".a", "/a", "_a", "a b", "a\n"]
    files = [*safe_files.items(), *((name, "x") for name in unsafe_names)]
    root = tmp_path / "the tree"
    for _ in range(2):
        rejected_df = save_files(
            make_df(spark, "filename string, content string", files), str(root)
        )

    assert tuples(rejected_df) == [(name,) for name in sorted(unsafe_names)]
    assert sorted(
        path.name for path in tmp_path.rglob("*") if path.is_file()
    ) == sorted(safe_files)
    assert tuples(scan_text_corpus(spark, str(root))) == [
        ("a._COPYING_", "pipelines", "é", 2),
        ("a.gz", "pipelines", "plain", 5),
        ("a.yml", "configs", " ", 1),
        ("a_notebook.py", "notebooks", safe_files["a_notebook.py"], 8),
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("query", ["embed_chunks_semantic"])
def test_every_chunk_and_query_has_finite_embedding(ask):
    is_finite = "len(list_filter(embedding, lambda x: isfinite(x))) = 64"
    assert ask(
        f"SELECT kind, item_id FROM result WHERE {is_finite} ORDER BY ALL"
    ) == ask(
        """
        SELECT 'chunk' AS kind, chunk_id AS item_id FROM kb_chunks
        UNION ALL SELECT 'search', query_id::VARCHAR FROM search_queries ORDER BY ALL"""
    )


def test_hashing_peak_memory_stays_below_input_size():
    sample_texts = pa.array(["alpha beta " * 400, None, "Gamma delta 42 " * 300, ""])
    texts = pa.concat_arrays([sample_texts] * 2500)
    tracemalloc.start()
    try:
        counts = compute_hashed_counts(texts, 64)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (counts == np.tile(compute_hashed_counts(sample_texts, 64), (2500, 1))).all()
    assert (
        counts[:4].sum(axis=1).tolist() == [800, 0, 900, 0]
        and peak_bytes < texts.nbytes
    )
