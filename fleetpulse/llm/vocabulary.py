"""Load a SentencePiece vocabulary and check which pieces may be adjacent."""

import os
from functools import lru_cache
from math import inf
from pathlib import Path

from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

DEFAULT_MODEL = "piece_bpe_32k.model"

# The whitespace marker used in model files. It is replaced with a plain space in pieces and texts.
SPACE_MARK = "\u2581"

# Bit width of a Unicode code point.
SYMBOL_BITS = 21

# Callers keep their own compact lookup tables, so only recently used pairs need to be cached here.
PAIR_CACHE_SIZE = 1 << 15


def read_model(path: str | None = None) -> bytes:
    """Read a model file on the submitting machine. Defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


class Vocabulary:
    """A BPE or unigram vocabulary whose pieces may start at a word boundary but never cross one."""

    def __init__(self, model_file: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_file)
        trainer_spec = model.trainer_spec
        normaliser_spec = model.normalizer_spec
        piece_types = model.SentencePiece
        self.is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self.adds_space = normaliser_spec.add_dummy_prefix
        self.unknown_id = trainer_spec.unk_id

        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces = [b""] * len(model.pieces)
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == piece_types.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                self.ids[piece], self.scores[piece], self.surfaces[piece_id] = (
                    piece_id,
                    entry.score,
                    piece.encode(),
                )
            elif entry.type == piece_types.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                self.byte_ids[byte], self.surfaces[piece_id] = piece_id, bytes([byte])
            elif entry.type == piece_types.UNKNOWN:
                self.surfaces[piece_id] = trainer_spec.unk_surface.encode()
            elif entry.type != piece_types.CONTROL:
                raise ValueError(
                    f"user-defined and unused pieces are not supported: {entry.piece}"
                )
        if trainer_spec.model_type not in (trainer_spec.BPE, trainer_spec.UNIGRAM):
            raise ValueError("only BPE and unigram models are supported")
        if any(" " in piece.lstrip(" ") for piece in self.ids):
            raise ValueError("pieces that cross words are not supported")

        needs_normaliser = (
            normaliser_spec.precompiled_charsmap
            or normaliser_spec.remove_extra_whitespaces
        )
        self._normaliser = (
            SentencePieceProcessor(model_proto=model_file) if needs_normaliser else None
        )
        self.may_follow = lru_cache(PAIR_CACHE_SIZE)(self._may_follow)

    def normalised(self, text: str) -> str:
        """Normalise `text` for the model, using the SentencePiece library if the model has normalisation rules."""
        if self._normaliser:
            text = self._normaliser.normalize(text)
        elif text and self.adds_space:
            text = " " + text
        return text.replace(SPACE_MARK, " ")

    def _may_follow(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as exactly these two pieces. `left` may be empty.

        A sequence of pieces is the BPE encoding of its text if and only if this holds for every adjacent pair.
        """
        parts = list(left + right)
        while len(parts) > 1:
            merge_scores = [
                self.scores.get(a + b, -inf) for a, b in zip(parts, parts[1:])
            ]
            if (best_score := max(merge_scores)) == -inf:
                break
            index = merge_scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])
