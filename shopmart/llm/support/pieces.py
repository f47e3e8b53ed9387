"""Load SentencePiece vocabularies and pre-tokenize texts at boundaries that no piece can span."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

from shopmart.llm.support.arrays import sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
CODE_POINTS = sys.maxunicode + 1

_PAIR_SLOTS = 2**20


def load_model(path: str | None) -> SentencePieceProcessor:
    """Load a model file on the submitting machine, defaulting to the one in $TOKENIZER_DIR."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a SentencePiece model or set {TOKENIZER_DIR_ENV_VAR}"
        )
    model_file = (
        Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    )
    return SentencePieceProcessor(model_proto=model_file.read_bytes())


def get_text_piece_ids(model: SentencePieceProcessor) -> dict[str, int]:
    """Map each piece to its id, excluding unknown, control, byte and unused pieces."""
    ids = list(range(len(model)))
    predicates = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
    is_special = np.any([predicate(ids) for predicate in predicates], axis=0)
    return {
        piece: i for i, piece in enumerate(model.id_to_piece(ids)) if not is_special[i]
    }


def byte_ids(model: SentencePieceProcessor) -> np.ndarray | None:
    """Return the ids of the 256 byte-fallback pieces, or None if the model lacks them."""
    ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    return np.array(ids, np.int32) if all(model.is_byte(ids)) else None


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pair_slots(characters: np.ndarray) -> np.ndarray:
    return (characters[:-1] * np.uint32(1021) + characters[1:]) % np.uint32(_PAIR_SLOTS)


@dataclass(frozen=True)
class Units:
    """Texts as code points, split into units that can be tokenized independently."""

    characters: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray


class UnitSplitter:
    """Splits text between any two characters that are never adjacent in a vocabulary piece."""

    def __init__(self, pieces: Iterable[str]):
        pairs = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # Hash collisions between pairs are harmless: they only produce longer units.
        self._apart = np.ones(_PAIR_SLOTS, bool)
        self._apart[_pair_slots(code_points("".join(pairs)))[::2]] = False

    def cut(self, texts: list[str]) -> Units:
        characters = code_points("".join(texts))
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = self._apart[_pair_slots(characters)]
        is_boundary[text_offsets] = True
        return Units(characters, text_offsets, np.flatnonzero(is_boundary))
