"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

from __future__ import annotations

import json
import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from showtally.llm.batches import RaggedArray, split_batches
from showtally.llm.packing_plan import Configuration, plan_sequences
from showtally.llm.tables import prepare_for_python_tasks
from showtally.llm.token_cache import (
    ENCODING_SLICE_BYTES,
    TokenCache,
    follows_non_whitespace,
    encode_in_batches,
    set_tokenizer_threads,
)
from showtally.operators.ranking import rank_position
from showtally.parameters import require_positive
from showtally.workspace import materialize

_SPACES, _STOPS = " \n", ".,;:!?#$%&*"
_WORDS_PER_RUN = 64


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and
    ``ids``. ``end_id`` is appended to every document, so null or empty text yields only that id.
    When a document is split, only its first piece may be shorter than ``capacity``. The checksum
    is computed over little-endian 32-bit ids and is returned even if ``keep_ids=False`` drops
    ``ids``. Duplicate rows and null ids are processed normally, and extra columns are ignored.
    """
    require_positive(capacity, "capacity")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    splits_words = _splits_at_word_boundaries(json.loads(definition))
    # Loading a tokenizer allocates tens of megabytes that are never released. The driver therefore
    # never loads one, and each worker caches its own in this broadcast, which is deserialized once
    # per worker and shared by its tasks.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "loaded" not in tokenizer_bc.value:
            tokenizer_bc.value["loaded"] = _load_tokenizer(
                tokenizer_bc.value["definition"], splits_words
            )
        cache = _build_token_cache(*tokenizer_bc.value["loaded"])
        for batch in split_batches(batches, size=ENCODING_SLICE_BYTES):
            text = RaggedArray.from_bytes(batch["text"])
            ids = cache.encode(
                text, _find_word_ends(text) if splits_words else text.offsets
            )
            terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
            ids = RaggedArray.from_lengths(terminated_ids, ids.lengths + 1)
            pieces = _split_into_pieces(batch["doc_id"], ids, capacity)
            yield pieces if keep_ids else pieces.drop_columns("ids")

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = prepare_for_python_tasks(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(tokenize_partition, schema + ", ids array<int>" * keep_ids)


def _load_tokenizer(
    definition: str, splits_words: bool
) -> tuple[Tokenizer, np.ndarray | None]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _token_byte_lengths(tokenizer) if splits_words else None


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token id. Each character of a byte-level token is one byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        i: len(t.content.encode())
        for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _build_token_cache(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray | None
) -> TokenCache:
    set_tokenizer_threads(1)

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if token_byte_lengths is None:
        return TokenCache(lambda texts: encode_in_batches(texts, encode_batch))

    def encode_in_runs(segments: pa.Array) -> RaggedArray:
        """Encode concatenated words to amortize per-call overhead, then split the ids by word."""
        words = RaggedArray.from_bytes(segments)
        concatenated = RaggedArray(words.values, words.offsets[[0, -1]])
        joinable = np.isin(words.offsets, _find_word_ends(concatenated))
        joinable[::_WORDS_PER_RUN] = False
        ids = encode_in_batches(
            RaggedArray(words.values, words.offsets[~joinable]).to_binary(),
            encode_batch,
        )
        token_ends = np.cumsum(token_byte_lengths[ids.values])
        return RaggedArray(
            ids.values, np.searchsorted(token_ends, words.offsets, side="right")
        )

    return TokenCache(encode_in_runs)


def _splits_at_word_boundaries(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer, which splits at every ``_find_word_ends`` offset."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    spans_boundary = re.compile(rf"[{_SPACES}]|[A-Za-z][{_STOPS}]").search
    added_tokens = definition.get("added_tokens") or []
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and set(ByteLevel.alphabet()) <= set(dict(model["vocab"]))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            spans_boundary(t["content"]) or t["rstrip"] or t["single_word"]
            for t in added_tokens
        )
    )


def _find_word_ends(text: RaggedArray) -> np.ndarray:
    """Return offsets of whitespace after non-whitespace and punctuation after an ASCII letter."""
    class_lookup = np.zeros(256, np.uint8)
    letter, space, punct = 1, 2, 3
    for class_id, characters in (
        (letter, string.ascii_letters),
        (space, _SPACES),
        (punct, _STOPS),
    ):
        class_lookup[list(characters.encode())] = class_id
    char_classes = class_lookup[text.values]
    positions = np.flatnonzero(char_classes >= space)
    is_space_boundary = (char_classes[positions] == space) & follows_non_whitespace(
        text, positions
    )
    return positions[is_space_boundary | (char_classes[positions - 1] == letter)]


def _split_into_pieces(
    doc_ids: pa.Array, ids: RaggedArray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-ids.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        ids.lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    pieces = RaggedArray.from_lengths(
        ids.values.astype("<i4", copy=False), ends - starts
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": pieces.lengths,
            "ids_crc32": pa.array(map(zlib.crc32, pieces.rows()), pa.int64()),
            "ids": pieces.to_lists(),
        }
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` within it.

    Only the length histogram is collected to the driver for planning. The plan maps the n-th piece
    of each length to a slot, and pieces are ranked by id without shuffling all pieces of one
    length into a single task. Sequences are numbered from 0 and filled contiguously. Empty input
    returns an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    demand = np.zeros(require_positive(capacity, "capacity") + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        demand[length] = count
    slots = _slots(pieces.sparkSession, plan_sequences(demand))

    sort_keys = ["doc_id", "piece", "ids_crc32"]
    keyed = pieces.select(F.struct("*").alias("row"), "length", *sort_keys)
    ranked = rank_position(keyed, None, sort_keys, by=["length"])
    index = F.col("row_num") - 1
    slot = F.array_max(F.filter("slots", lambda slot: slot["first_piece"] <= index))
    assigned = ranked.join(F.broadcast(slots), "length").select(
        "*", F.inline(F.array(slot))
    )
    index_in_range = index - F.col("first_piece")
    copies = F.col("copies")
    return assigned.select(
        "row.*",
        (
            F.col("first_sequence") + F.call_function("div", index_in_range, copies)
        ).alias("sequence_id"),
        (F.col("first_offset") + index_in_range % copies * F.col("length")).alias(
            "offset"
        ),
    )


def _slots(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build a lookup table of planned slot ranges per length, with at most ``capacity`` rows."""
    slots = defaultdict(list)
    assigned_counts = Counter()
    next_sequence_id = 0
    for configuration, count in plan.items():
        offset = 0
        for length, copies in Counter(configuration).items():
            slots[length].append(
                (assigned_counts[length], next_sequence_id, offset, copies)
            )
            assigned_counts[length] += count * copies
            offset += length * copies
        next_sequence_id += count
    field_names = ("first_piece", "first_sequence", "first_offset", "copies")
    slot_ranges = pa.array(
        slots.values(),
        pa.list_(pa.struct([(name, pa.int64()) for name in field_names])),
    )
    lengths = pa.array(list(slots), pa.int64())
    return spark.createDataFrame(pa.table({"length": lengths, "slots": slot_ranges}))


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
