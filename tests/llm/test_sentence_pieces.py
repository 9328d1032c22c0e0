import random
import struct
from dataclasses import replace
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from showtally.llm import piece_model
from showtally.llm.piece_model import PieceModel
from showtally.llm.queries import SENTENCEPIECE_MODEL, sentence_piece_ids
from showtally.llm.sentence_pieces import SentencePieceTokenizer
from showtally.llm.tables import load
from showtally.llm.token_cache import resolve_tokenizer_path
from tests.llm.corpus import documents, text, with_conflicting_columns
from tests.support import make_df, tuples


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "the",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "7",
        "é",
        "日",
        "😀",
        "\0",
        "<s>",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(800)]
    space_runs = [f"a{' ' * count}{suffix}" for count in range(70) for suffix in "b7"]
    return [*texts, *space_runs, " " * 40, None, "", text(rng, 40_000)]


def build_unigram_model(remove_extra_whitespace: bool) -> bytes:
    """Build a minimal unigram model with synthetic scores, manually serialized as protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(surface: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, surface.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    scores = {
        "▁": -2.1,
        "a": -3.3,
        "b": -3.7,
        "▁a": -2.9,
        "ab": -4.01,
        "▁the": -3.13,
        "bb": -8.5,
    }
    pieces = [
        encode_piece("<unk>", 0, piece_model.UNKNOWN),
        encode_piece("[end]", 0, piece_model.CONTROL),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, piece_model.BYTE) for byte in range(256)
    ]
    pieces += [
        encode_piece(surface, score, piece_model.NORMAL)
        for surface, score in scores.items()
    ]
    byte_fallback = b"\x98\x02\x01"
    normalizer = encode_field(1, b"identity") + bytes([0x20, remove_extra_whitespace])
    return (
        b"".join(pieces) + encode_field(2, byte_fallback) + encode_field(3, normalizer)
    )


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL)


def test_query_token_ids_match_sentencepiece(spark, datasets, model_path):
    rows = tuples(load(spark, datasets["sf0.01"], "documents"), "doc_id", "text")
    ids_per_doc = SentencePieceProcessor(model_file=model_path).encode(
        [doc_text for _, doc_text in rows]
    )
    expected = [
        (doc_id, ids, len(ids), True, True)
        for (doc_id, _), ids in zip(rows, ids_per_doc)
    ]
    assert tuples(sentence_piece_ids(spark, datasets["sf0.01"])) == expected


@pytest.mark.parametrize("kind", ["bpe", "unigram", "trimming unigram"])
def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, model_path, tmp_path, kind
):
    if kind != "bpe":
        model_path = str(tmp_path / "unigram.model")
        Path(model_path).write_bytes(build_unigram_model(kind == "trimming unigram"))
    reference = SentencePieceProcessor(model_file=model_path)
    tokenizer = SentencePieceTokenizer(spark, model_path)
    rows = [
        (None, "no id"),
        *enumerate(generate_edge_case_texts()),
        (10_000, "twice"),
        (10_000, "twice"),
    ]
    encoded_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, rows), "ids", "parity")
    )

    encoded_rows = tuples(encoded_df)
    decoded_rows = tuples(tokenizer.decode(encoded_df))
    for (doc_id, doc_text), encoded_row, decoded_row in zip(
        rows, encoded_rows, decoded_rows, strict=True
    ):
        ids = reference.encode(doc_text or "")
        assert encoded_row == (
            doc_id,
            ids,
            len(ids),
            True,
            reference.decode(ids) == (doc_text or ""),
        ), repr(doc_text)
        assert decoded_row == (doc_id, reference.decode(ids))
    assert all(round_trip for *_, round_trip in encoded_rows) == (
        kind != "trimming unigram"
    )


def test_parity_check_flags_tokenization_mismatch(spark, tmp_path, monkeypatch):
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(False))
    # Force a mismatch by giving the rebuilt model an incorrect score for the piece "bb".
    parsed_model = PieceModel.parse(build_unigram_model(False))
    corrupted_model = replace(parsed_model, scores=(*parsed_model.scores[:-1], -1.0))
    with monkeypatch.context() as patch:
        patch.setattr(PieceModel, "parse", lambda serialized: corrupted_model)
        tokenizer = SentencePieceTokenizer(spark, str(tmp_path / "unigram.model"))
    docs_df = documents(spark, [(1, "a bb a"), (2, "a b")])
    assert tuples(tokenizer.encode(docs_df), "doc_id", "parity") == [
        (1, False),
        (2, True),
    ]
    assert (
        tuples(tokenizer.encode(docs_df, verify=False), "parity", "round_trip")
        == [(None, None)] * 2
    )


def test_handles_edge_case_token_ids_and_empty_input(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    tokenizer = SentencePieceTokenizer(spark, model_path)
    id_lists = [
        None,
        [],
        [1, *reference.encode("hi there"), 2],
        [None, 10**6],
        [3 + 0xC3],
    ]
    decoded_df = tokenizer.decode(
        make_df(spark, "doc_id bigint, ids array<int>", enumerate(id_lists))
    )
    assert [doc_text for _, doc_text in tuples(decoded_df)] == [
        "",
        "",
        "hi there",
        " ⁇  ⁇ ",
        "\ufffd",
    ]
    assert tokenizer.encode(documents(spark, [])).isEmpty()


def test_rebuilt_tokenizer_works_standalone(model_path):
    tokenizer = PieceModel.parse(Path(model_path).read_bytes()).tokenizer()
    sample = "Grüße,  日本 🦩\n"
    ids = tokenizer.encode(sample).ids
    assert ids == SentencePieceProcessor(model_file=model_path).encode(sample)
    assert tokenizer.decode(ids) == sample


@pytest.mark.parametrize("content", [b"", b'{"model": 1}', b"\x0a\xff"])
def test_parse_rejects_invalid_model_files(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(content)
