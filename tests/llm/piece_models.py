"""Build SentencePiece model files from explicit vocabularies, without training."""

import struct
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, MERGES = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def _encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_model(
    model_dir: Path,
    scores: dict[str, float],
    model_type: int,
    spells_bytes: bool,
    keeps_spaces: bool = True,
) -> tuple[str, SentencePieceProcessor]:
    """Write a model with the given pieces and return its path and a SentencePiece tokenizer."""
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * spells_bytes)),
        *((piece, score, NORMAL) for piece, score in scores.items()),
    ]
    model_proto = b"".join(
        _encode_length_delimited(
            1,
            _encode_length_delimited(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    model_proto += _encode_length_delimited(
        2, bytes([0x18, model_type, 0x98, 0x02, spells_bytes])
    )
    model_proto += _encode_length_delimited(3, bytes([0x20, not keeps_spaces]))
    (model_dir / "pieces.model").write_bytes(model_proto)
    return str(model_dir / "pieces.model"), SentencePieceProcessor(
        model_proto=model_proto
    )
