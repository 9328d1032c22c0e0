import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from showtally.llm import packing
from showtally.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from showtally.llm.packing_plan import _add_by_best_fit, solve_knapsack, plan_sequences
from showtally.llm.queries import PACKING_TOKENIZER, packed_sequences
from showtally.llm.tables import load
from showtally.llm.token_cache import resolve_tokenizer_path
from tests.llm.corpus import documents, text, with_conflicting_columns
from tests.support import tuples

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, tokenizer_path: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, body in rows:
        token_ids = [*tokenizer.encode(body or "", add_special_tokens=False).ids, 0]
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4"))
            pieces[doc_id, piece_index, start, end - start, checksum] += 1
    return pieces


def checked_sequence_lengths(packed_df) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*spans)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(spans[-1]) for spans in sequences.values()]


@given(st.lists(st.integers(0, 20), min_size=1, max_size=25))
@settings(deadline=None)
def test_knapsack_finds_optimal_solution(values):
    prices = np.array([0, *values], float)
    best_values = [0]
    for capacity in range(1, len(prices)):
        best_values.append(
            max(
                prices[length] + best_values[capacity - length]
                for length in range(1, capacity + 1)
            )
        )
    solution = solve_knapsack(prices, len(values))
    assert (
        sum(solution) <= len(values) and prices[list(solution)].sum() == best_values[-1]
    )


@given(
    st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11 + 3]), min_size=1, max_size=30
    )
)
@settings(deadline=None)
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    slot_counts = Counter()
    for configuration, num_sequences in plan_sequences(np.array([0, *counts])).items():
        assert num_sequences > 0 and 0 < sum(configuration) <= len(counts)
        for length in configuration:
            slot_counts[length] += num_sequences
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_plan_is_optimal_on_best_fit_decreasing_11_over_9_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 600, 600, 600, 1200
    assert plan_sequences(demand).total() == 900


def test_plan_reserves_short_pieces_when_one_length_dominates():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 10_000).astype(int) % 2048 + 1
    demand = np.bincount(lengths, minlength=2049)
    demand[700] += 5000
    assert (
        plan_sequences(demand).total()
        <= 1.005 * _add_by_best_fit(Counter(), demand).total()
    )


def test_query_packs_all_tokens_with_minimal_padding(spark, datasets):
    rows = tuples(load(spark, datasets["sf0.01"], "documents"), "doc_id", "text")
    packed_df = packed_sequences(spark, datasets["sf0.01"])
    expected = expected_pieces(rows, resolve_tokenizer_path(PACKING_TOKENIZER), 2048)
    assert Counter(tuples(packed_df, *PIECE_COLUMNS)) == expected
    lengths = checked_sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) / 2048 + 2


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_case_texts(spark, name):
    rng = random.Random(0)
    fragments = [
        "a",
        "it",
        "'s",
        " ",
        "  ",
        "\n",
        "\t",
        ".",
        "!?",
        "7",
        "é",
        "\xa0",
        "日",
        "\u2003",
    ]
    fragments += ["\x85", "😀", "<|endoftext|>", "#"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, None, "", text(rng, 30_000)]),
        (0, texts[0]),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "length", "ids", "piece")
    pieces_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(name), capacity=16, keep_ids=False
    )
    assert Counter(tuples(pieces_df)) == expected_pieces(
        rows, resolve_tokenizer_path(name), 16
    )


def test_assembles_sequences_from_duplicate_rows(spark, cramped):
    rows = [(n % 40, "a" + " a" * (n % 40)) for n in range(80)] + [(99, None)] * 50
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER), capacity=16
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "slots"), capacity=16
    )
    sequences = assemble_sequences(packed_df).collect()
    assert sorted(len(row.ids) for row in sequences) == sorted(
        checked_sequence_lengths(packed_df)
    )
    assert max(checked_sequence_lengths(packed_df)) == 16 and sum(
        row.ids.count(0) for row in sequences
    ) == len(rows)
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(pieces_df, capacity=8)


def test_empty_input_returns_no_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert pack_pieces(pieces_df).isEmpty()


def test_tokenizer_is_loaded_only_on_executors(spark, monkeypatch):
    # Executors get their own copy of this list, so it records only loads on the driver.
    driver_loads = []

    def spy_from_str(tokenizer_json: str) -> Tokenizer:
        driver_loads.append(len(tokenizer_json))
        return Tokenizer.from_str(tokenizer_json)

    monkeypatch.setattr(packing, "Tokenizer", SimpleNamespace(from_str=spy_from_str))
    rows = [(1, "one two three four five"), (2, None)]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces_df = tokenize_into_pieces(documents(spark, rows), path, capacity=4)
    assert Counter(tuples(pieces_df, *PIECE_COLUMNS)) == expected_pieces(rows, path, 4)
    assert not driver_loads
