"""A SentencePiece model file, read and rebuilt as a tokenizer of the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Piece types and model types from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# A unigram piece with this score is never selected, so special tokens that appear in the input are
# tokenized as plain text.
_IMPOSSIBLE_SCORE = -1e9


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields needed for encoding and decoding."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_whitespace: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse a serialized model. Lookups use protobuf field numbers and their defaults."""
        try:
            fields = list(_fields(serialized))
            pieces = [
                dict(_fields(value))
                for field_number, value in fields
                if field_number == 1
            ]
            trainer_spec, normalizer_spec = (
                dict(_fields(dict(fields).get(n, b""))) for n in (2, 3)
            )
            model = cls(
                pieces=tuple(piece[1].decode() for piece in pieces),
                scores=tuple(
                    struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
                ),
                kinds=tuple(piece.get(3, NORMAL) for piece in pieces),
                algorithm=trainer_spec.get(3, UNIGRAM),
                byte_fallback=bool(trainer_spec.get(35, False)),
                unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
                character_map=normalizer_spec.get(2, b""),
                add_dummy_prefix=bool(normalizer_spec.get(3, True)),
                remove_extra_whitespace=bool(normalizer_spec.get(4, True)),
            )
        except (AttributeError, LookupError, TypeError, struct.error) as error:
            raise ValueError("this is not a SentencePiece model") from error
        marks_word_starts = normalizer_spec.get(5, True) and not trainer_spec.get(
            24, False
        )
        if UNKNOWN not in model.kinds:
            raise ValueError("this is not a SentencePiece model")
        if model.algorithm not in (UNIGRAM, BPE) or not marks_word_starts:
            raise ValueError(
                "only unigram and BPE models that mark word starts are supported"
            )
        if model.algorithm == BPE and USER_DEFINED in model.kinds:
            raise ValueError("BPE models with user-defined pieces are not supported")
        return model

    @property
    def keeps_words_apart(self) -> bool:
        """Whether each word of a text can be encoded independently."""
        spans_words = (
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.add_dummy_prefix and not any(spans_words)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normalizer()
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, "never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
                decoders.Strip(" ", left=int(self.add_dummy_prefix)),
            ]
        )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface.encode()}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special_surfaces.get(
                    kind, piece.replace(SPACE_MARKER, " ").encode()
                )
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.remove_extra_whitespace:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z| +(?= )"), "")
            )
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE_MARKER))
        return normalizers.Sequence(steps)

    def _unigram(self) -> models.Model:
        max_score = max(
            score for score, kind in zip(self.scores, self.kinds) if kind == NORMAL
        )
        vocab = [
            (
                piece,
                {NORMAL: score, USER_DEFINED: max_score}.get(kind, _IMPOSSIBLE_SCORE),
            )
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
        ]
        return models.Unigram(vocab, self.kinds.index(UNKNOWN), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build a BPE model, deriving the merge rules because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the third piece's score.
        """
        vocab = {piece: token_id for token_id, piece in enumerate(self.pieces)}
        normal_pieces = {
            piece for piece, kind in zip(self.pieces, self.kinds) if kind == NORMAL
        }
        # On tied scores the leftmost pair merges first and keeps extending to the right, so prefer
        # the longer left piece.
        ranked_merges = sorted(
            (-self.scores[vocab[piece]], -split_at, piece[:split_at], piece[split_at:])
            for piece in normal_pieces
            for split_at in range(1, len(piece))
            if piece[:split_at] in normal_pieces and piece[split_at:] in normal_pieces
        )
        return models.BPE(
            vocab,
            [(left, right) for *_, left, right in ranked_merges],
            unk_token=self.pieces[self.kinds.index(UNKNOWN)],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
