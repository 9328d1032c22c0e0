"""Text embeddings, computed with feature hashing or a pretrained sentence model."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.operators.neighbours import matrix_to_vectors
from showtally.operators.tasks import register_pickle_by_value, ensure_min_parallelism
from showtally.retrieval.terms import compute_hashed_counts
from showtally.sources.folders import Folder

register_pickle_by_value(__name__)


class Embedder(Protocol):
    """Maps a text column to fixed-size vectors, comparable only under the same ``name``."""

    @property
    def name(self) -> str: ...

    def __call__(self, text: Column) -> Column: ...


@dataclass(frozen=True)
class HashingEmbedder:
    """Embeds text as L2-normalized, feature-hashed token counts (Weinberger et al., 2009).

    It needs no model and is reproducible on any system with MD5, but captures only lexical
    similarity, not semantic similarity.
    """

    dimensions: int = 64

    @property
    def name(self) -> str:
        return f"md5-token-counts-{self.dimensions}"

    def __call__(self, text: Column) -> Column:
        return self.with_token_count(text)["embedding"]

    def with_token_count(self, text: Column) -> Column:
        """Return a struct of ``token_count`` and ``embedding`` (all zeros if there are no tokens)."""
        dimensions = self.dimensions

        @F.arrow_udf("token_count int, embedding array<double>")
        def embed(texts: pa.Array) -> pa.Array:
            counts = compute_hashed_counts(texts, dimensions)
            vectors = counts / np.maximum(
                np.linalg.norm(counts, axis=1, keepdims=True), 1
            )
            fields = [counts.sum(axis=1, dtype=np.int32), matrix_to_vectors(vectors)]
            return pa.StructArray.from_arrays(fields, ["token_count", "embedding"])

        return embed(text)


@dataclass(frozen=True)
class SentenceModel:
    """A pretrained encoder, held as the contents of its ``model.onnx`` and ``tokenizer.json``.

    The model's first output must have one vector per token. Text longer than ``max_tokens``,
    including special tokens, is encoded in windows. The embedding is mean-pooled over all tokens
    and L2-normalized. The model files are broadcast and loaded once per task. Executors need
    ``onnxruntime`` and ``tokenizers``.
    """

    network: bytes = field(repr=False)
    tokenizer_json: str = field(repr=False)
    max_tokens: int = 128
    batch_size: int = 32

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, **options: int
    ) -> SentenceModel:
        read_file = Folder(spark, path).read_file
        return cls(
            read_file("model.onnx"), read_file("tokenizer.json").decode(), **options
        )

    @classmethod
    def from_table(cls, models: DataFrame, **options: int) -> SentenceModel:
        """Load the model with the highest ``model_id``."""
        latest_model = models.orderBy(F.desc("model_id")).first()
        if latest_model is None:
            raise ValueError("no sentence model was supplied")
        return cls(
            bytes(latest_model.model_onnx), latest_model.tokenizer_json, **options
        )

    @property
    def name(self) -> str:
        digest = hashlib.sha256(self.network + self.tokenizer_json.encode()).hexdigest()
        return f"onnx-{digest[:16]}-{self.max_tokens}"

    def __call__(self, text: Column) -> Column:
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.network, self.tokenizer_json)
        )
        max_tokens = self.max_tokens
        batch_size = self.batch_size

        @F.arrow_udf("array<float>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _OnnxEncoder(*broadcast_model.value, max_tokens, batch_size)
            for texts in batches:
                yield matrix_to_vectors(encoder.embed(texts.fill_null("").to_pylist()))

        return encode(text)


class _OnnxEncoder:
    def __init__(
        self, model_bytes: bytes, tokenizer_json: str, max_tokens: int, batch_size: int
    ) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_bytes, options)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = max_tokens - self._tokenizer.num_special_tokens_to_add(False)
        self._batch_size = batch_size

    def embed(self, texts: list[str]) -> np.ndarray:
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        # Sort windows by length to minimize padding within each batch.
        rows, ids = zip(*sorted(windows, key=lambda window: len(window[1])))
        offsets = range(0, len(ids), self._batch_size)
        sums = np.concatenate(
            [self._token_sums(ids[i : i + self._batch_size]) for i in offsets]
        )
        vectors = np.zeros((len(texts), sums.shape[1]))
        np.add.at(vectors, list(rows), sums)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._window)
        windows = (encoding, *encoding.overflowing)
        return [self._tokenizer.post_process(window).ids for window in windows]

    def _token_sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), np.int64)
        mask = np.zeros_like(ids)
        for row, window in enumerate(windows):
            ids[row, : len(window)], mask[row, : len(window)] = window, 1
        tensors = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._session.get_inputs()}
        return np.einsum(
            "wtd,wt->wd", self._session.run(None, inputs)[0], mask.astype(np.float32)
        )


def embed_text(
    df: DataFrame, column: str, embedder: Embedder = HashingEmbedder()
) -> DataFrame:
    """Embed a text column into a single-precision ``embedding`` column."""
    return df.withColumn("embedding", embedder(F.col(column)).cast("array<float>"))


def embed_chunks_and_queries(
    chunks: DataFrame, queries: DataFrame, embedder: Embedder
) -> DataFrame:
    """Embed chunks and queries with one embedder, returning ``kind``, ``item_id``, ``embedding``."""
    texts = chunks.selectExpr(
        "'chunk' AS kind", "chunk_id AS item_id", "document AS text"
    ).union(queries.selectExpr("'search'", "CAST(query_id AS STRING)", "query_text"))
    return embed_text(ensure_min_parallelism(texts), "text", embedder).drop("text")
