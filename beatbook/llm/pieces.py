"""Encode text as SentencePiece ids and decode ids back to text.

Text is segmented with a streaming Viterbi search. If no piece contains a pair of adjacent bytes,
every segmentation has a boundary between them. Text is split into spans at these boundaries, so a
task searches each distinct span only once.
"""

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when
from sentencepiece import SentencePieceProcessor

from beatbook.functions import ColumnOrName, as_column
from beatbook.llm.texts import get_bytes_and_offsets, map_chunks, sanitize_text
from beatbook.llm.viterbi import Memo, Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_CHUNK_BYTES = 2 * 1024 * 1024
_CACHE_BYTES = 64 * 1024 * 1024
_CACHE_ENTRY_BYTES = 150

# Protobuf field numbers and model type enum values used in SentencePiece model files.
_TRAINER, _NORMALIZER = 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_USER_SYMBOLS = 31
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACE = 4
_UNIGRAM, _BPE = 1, 2


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytearray]:
    """Parse a protobuf message by field number, concatenating the bytes of repeated fields."""
    stream, fields = iter(message), {}

    def read_varint(byte: int) -> int:
        return byte if byte < 0x80 else byte & 0x7F | read_varint(next(stream)) << 7

    for byte in stream:
        field, wire_type = divmod(read_varint(byte), 8)
        if wire_type == 0:
            fields[field] = read_varint(next(stream))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
            fields.setdefault(field, bytearray()).extend(
                next(stream) for _ in range(size)
            )
    return fields


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: piece `ids` and `scores`, and the bytes each id decodes to."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: dict[int, int]
    unknown_id: int
    is_bpe: bool
    adds_space: bool


def load_model(path: str | None = None) -> PieceModel:
    """Load a unigram or BPE model file, by default `DEFAULT_MODEL` in `$TOKENIZER_DIR`.

    The file is only needed on the driver. Models that normalize their input before segmentation
    are rejected, because decoding could not restore the original text.
    """
    proto = Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    processor = SentencePieceProcessor(model_proto=proto)
    fields = _parse_protobuf_fields(proto)
    trainer, normalizer = (
        _parse_protobuf_fields(fields.get(field, b""))
        for field in (_TRAINER, _NORMALIZER)
    )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    if (
        model_type not in (_UNIGRAM, _BPE)
        or trainer.get(_SPACE_AS_SUFFIX)
        or trainer.get(_USER_SYMBOLS)
    ):
        raise ValueError("only plain unigram and BPE models are supported")
    if normalizer.get(_CHARACTER_MAP) or normalizer.get(_TRIMS_SPACE, True):
        raise ValueError(
            "models that normalize characters or white space are not supported"
        )

    ids, byte_ids, surfaces = {}, {}, []
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id).replace(_SPACE, " ")
        surface = piece.encode()
        if processor.is_byte(piece_id):
            surface = bytes([int(piece[1:-1], 16)])
            byte_ids[surface[0]] = piece_id
        elif processor.is_control(piece_id):
            surface = b""
        elif processor.is_unknown(piece_id):
            surface = _UNKNOWN_TEXT.encode()
        elif not processor.is_unused(piece_id):
            ids[piece] = piece_id
        surfaces.append(surface)
    return PieceModel(
        ids=ids,
        scores={
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        },
        surfaces=surfaces,
        byte_ids=byte_ids,
        unknown_id=processor.unk_id(),
        is_bpe=model_type == _BPE,
        adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
    )


class _Encoder(dict):
    """An encoder backed by a size-bounded cache that maps text spans to their packed ids."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._cached_bytes = model, 0

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model.scores, self._model.is_bpe)

    @cached_property
    def _parts(self) -> np.ndarray:
        """Lookup table by 16-bit byte pair: true if no piece or character contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._model.ids for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split.ravel()

    def _pack(self, piece: str) -> bytes:
        model = self._model
        if piece in model.ids or not model.byte_ids:
            return array("i", [model.ids.get(piece, model.unknown_id)]).tobytes()
        return array("i", [model.byte_ids[byte] for byte in piece.encode()]).tobytes()

    @cached_property
    def _packed(self) -> Callable[[str], bytes]:
        return Memo(self._pack).__getitem__

    def __missing__(self, span: str) -> bytes:
        if self._cached_bytes > _CACHE_BYTES:
            self.clear()
            self._cached_bytes = 0
        packed = self[span] = b"".join(map(self._packed, self._segmenter.segment(span)))
        self._cached_bytes += _CACHE_ENTRY_BYTES + len(span) + len(packed)
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._parts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        packed = pa.array(
            [self[span] for span in spans.dictionary.to_pylist()], pa.binary()
        )
        id_bytes, span_offsets = get_bytes_and_offsets(packed.take(spans.indices))
        row_offsets = span_offsets[np.searchsorted(boundaries, offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(row_offsets, pa.int32()), id_bytes.view(np.int32)
        )


def encode(text: ColumnOrName, model: PieceModel) -> Column:
    """Encode the full text as token ids. Null returns null; empty text returns an empty array.

    The ids match SentencePiece's output, except that a literal U+2581 is not treated as a space.
    Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte
    pieces.
    """
    text = as_column(text)
    prefixed = when(text != "", concat(lit(" "), text)) if model.adds_space else text
    ids = map_chunks(
        _Encoder(model).encode, "array<int>", sanitize_text(prefixed), _CHUNK_BYTES
    )
    return when(text.isNotNull(), ids)


def decode(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of ids to text. This exactly inverts `encode` if the model has byte pieces.

    A null array returns null, and control ids are skipped. Null and out-of-vocabulary ids decode as
    the unknown id, and invalid UTF-8 is replaced with U+FFFD.
    """
    surfaces = pa.array(model.surfaces, pa.binary())
    unknown_id = model.unknown_id
    prefix = " " if model.adds_space else ""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id
        )
        data, offsets = get_bytes_and_offsets(surfaces.take(valid_ids))
        ends = offsets[np.cumsum(id_lists.value_lengths().fill_null(0))]
        texts = (
            part.tobytes().decode(errors="replace")
            for part in np.split(data, ends[:-1])
        )
        return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

    ids = as_column(ids)
    return when(ids.isNotNull(), map_chunks(decode_batch, "string", ids))
