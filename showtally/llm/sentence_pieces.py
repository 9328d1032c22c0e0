"""SentencePiece encoding and decoding of DataFrames, backed by the tokenizers library."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from showtally.llm.batches import RaggedArray, split_batches
from showtally.llm.piece_model import CONTROL, SPACE_MARKER, UNKNOWN, PieceModel
from showtally.llm.tables import prepare_for_python_tasks
from showtally.llm.token_cache import (
    ENCODING_SLICE_BYTES,
    TokenCache,
    follows_non_whitespace,
    encode_in_batches,
    set_tokenizer_threads,
)

# Sentinel appended to the cached ids of a word that the two libraries encode differently.
_AMBIGUOUS_ID = -1


class SentencePieceTokenizer:
    """Tokenizer whose model is loaded once from ``model_path`` and broadcast to the executors."""

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2) -> None:
        serialized = Path(model_path).read_bytes()
        model = PieceModel.parse(serialized)
        self._threads = threads
        self._by_word = model.keeps_words_apart
        encoders = model.tokenizer(), SentencePieceProcessor(model_proto=serialized)
        self._encoders = spark.sparkContext.broadcast(encoders)
        self._decoder = _Decoder(model)

    def encode(self, docs: DataFrame, verify: bool = True) -> DataFrame:
        """Encode each row's full text, returning ``doc_id``, ``ids``, ``n_tokens`` and two checks.

        ``parity`` is true if the sentencepiece library produces the same ids for every word.
        ``round_trip`` is true if the ids decode to exactly the input text, which a normalizing
        model does not guarantee. Both are null unless ``verify`` is set. A null text is treated as
        empty and has no token ids. Duplicate rows and rows with a null ``doc_id`` are encoded as
        usual, extra columns are ignored, and empty input gives an empty result.
        """
        encoders, decoder = self._encoders, self._decoder
        threads, by_word = self._threads, self._by_word

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            set_tokenizer_threads(threads)
            cache = _cached_encoder(*encoders.value, verify)
            for batch in split_batches(batches, size=ENCODING_SLICE_BYTES):
                text = RaggedArray.from_bytes(batch["text"])
                ids = cache.encode(
                    *(
                        _strip_word_leading_spaces(text)
                        if by_word
                        else (text, text.offsets)
                    )
                )
                parity = round_trip = pa.nulls(len(batch), pa.bool_())
                if verify:
                    parity = ids.count(ids.values == _AMBIGUOUS_ID) == 0
                    ids = (
                        ids if parity.all() else ids.where(ids.values != _AMBIGUOUS_ID)
                    )
                    round_trip = pc.equal(decoder.to_bytes(ids), text.to_binary())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids.to_lists(),
                        "n_tokens": ids.lengths,
                        "parity": parity,
                        "round_trip": round_trip,
                    }
                )

        return prepare_for_python_tasks(
            docs.select(F.col("doc_id").cast("long"), "text")
        ).mapInArrow(
            encode_batches,
            "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean",
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

        Control ids are skipped, null and out-of-vocabulary ids decode to the unknown piece, and
        invalid UTF-8 is replaced with U+FFFD. A null list decodes to an empty string.
        """
        decoder = self._decoder

        @F.arrow_udf("string")
        def to_text(id_lists: pa.Array) -> pa.Array:
            lengths = pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
            ids = RaggedArray.from_lengths(
                pc.fill_null(id_lists.flatten(), -1).to_numpy(), lengths
            )
            texts = decoder.to_bytes(ids).to_pylist()
            return pa.array(
                [text.decode(errors="replace") for text in texts], pa.string()
            )

        return encoded.select("doc_id", to_text("ids").alias("text"))


def _cached_encoder(
    tokenizer: Tokenizer, reference: SentencePieceProcessor, verify: bool
) -> TokenCache:
    def encode_batch(words: list[str]) -> list[list[int]]:
        actual = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]
        expected = reference.encode(words, num_threads=1) if verify else actual
        return [
            ids if ids == expected_ids else [*ids, _AMBIGUOUS_ID]
            for ids, expected_ids in zip(actual, expected)
        ]

    return TokenCache(lambda words: encode_in_batches(words, encode_batch))


def _strip_word_leading_spaces(text: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Remove the space before each word and return the stripped text with the split positions.

    The model's dummy prefix restores the space during encoding.
    """
    spaces = np.flatnonzero(text.values == 0x20)
    is_boundary = np.zeros(len(text.values) + 1, bool)
    is_boundary[text.offsets] = True
    spaces = spaces[follows_non_whitespace(text, spaces) & ~is_boundary[spaces + 1]]
    offsets = text.offsets - np.searchsorted(spaces, text.offsets)
    return RaggedArray(np.delete(text.values, spaces), offsets), spaces - np.arange(
        len(spaces)
    )


class _Decoder:
    """Decodes rows of token ids to bytes with a single gather from a piece lookup table."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = model.surfaces()
        drops_prefix = model.add_dummy_prefix or model.remove_extra_whitespace
        # The second half of the table holds each piece's surface form at the start of a text.
        initial_surfaces = [
            surface[1:] if drops_prefix and piece.startswith(SPACE_MARKER) else surface
            for piece, surface in zip(model.pieces, surfaces)
        ]
        self._table = pa.array(surfaces + initial_surfaces, pa.binary())
        self._is_control = np.array(model.kinds) == CONTROL
        self._unknown_id = model.kinds.index(UNKNOWN)

    def to_bytes(self, ids: RaggedArray) -> pa.Array:
        vocab_size = len(self._is_control)
        valid_ids = np.where(
            (ids.values >= 0) & (ids.values < vocab_size), ids.values, self._unknown_id
        )
        ids = RaggedArray(valid_ids, ids.offsets)
        is_control = self._is_control[valid_ids]
        if is_control.any():
            ids = ids.where(~is_control)
        ids.values[ids.offsets[:-1][ids.lengths > 0]] += vocab_size
        pieces = RaggedArray.from_bytes(self._table.take(ids.values))
        return RaggedArray(pieces.values, pieces.offsets[ids.offsets]).to_binary()
