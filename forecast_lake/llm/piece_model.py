"""Parse a SentencePiece model file into tables of pieces and BPE merge metadata."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece

from forecast_lake.session import register_module_by_value
from forecast_lake.sources.files import chunk_by_size

register_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NEVER_MERGED_RANK = 2**31 - 1

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX, _SPACE_AS_SUFFIX = 3, 3, 3, 24
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

_SYMBOLS_TYPE = pa.list_(pa.struct({"made": pa.int32(), "lasts": pa.int32()}))
_MERGE_TABLE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "id": pa.int32(),
        "rank": pa.int32(),
        "head": _SYMBOLS_TYPE,
        "tail": _SYMBOLS_TYPE,
    }
)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. ``pieces`` maps ids to normal pieces, written with literal spaces.

    ``surfaces`` holds the decoded bytes for each id. ``byte_ids`` holds the id of each byte if the
    model uses byte fallback for unknown characters, and is empty otherwise.
    """

    proto: bytes
    is_bpe: bool
    adds_space: bool
    pieces: dict[int, str]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        proto = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        fields = list(_iter_protobuf_fields(proto))
        trainer, normaliser = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        types = [
            dict(_iter_protobuf_fields(v)).get(_PIECE_TYPE, _NORMAL)
            for n, v in fields
            if n == _PIECES
        ]
        if model_type not in (_UNIGRAM, _BPE) or trainer.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "only unigram and BPE models with leading spaces are supported"
            )
        if {_USER_DEFINED, _UNUSED} & set(types):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )

        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        tokens = [processor.id_to_piece(i) for i in range(len(types))]
        pieces = {
            i: tokens[i].replace(SPACE, " ")
            for i, t in enumerate(types)
            if t == _NORMAL
        }
        id_to_byte = {
            i: int(token[3:5], 16)
            for i, token in enumerate(tokens)
            if processor.is_byte(i)
        }
        surfaces = [
            (pieces.get(i) or processor.decode([i])).encode() for i in range(len(types))
        ]
        for i, byte in id_to_byte.items():
            surfaces[i] = bytes([byte])
        return cls(
            proto=proto,
            is_bpe=model_type == _BPE,
            adds_space=bool(normaliser.get(_DUMMY_PREFIX, True)),
            pieces=pieces,
            scores=[processor.get_score(i) for i in range(len(types))],
            surfaces=surfaces,
            byte_ids=sorted(id_to_byte, key=id_to_byte.get),
            unknown_id=processor.unk_id(),
        )

    def piece_table(self) -> pa.Table:
        """Return a table of each ``piece`` with its ``id`` and, for a unigram model, its ``score``.

        For BPE, each row has the ``rank`` of the merge that produces the piece, and the symbols
        seen at its ``head`` and ``tail`` as it is merged from characters, indexed by length minus
        one. A symbol exists once merges up to rank ``made`` are applied, and survives merges up to
        rank ``lasts``. Single characters have a null head and tail, and pieces that BPE cannot
        produce are omitted.
        """
        if not self.is_bpe:
            scores = [self.scores[i] for i in self.pieces]
            ids = pa.array(list(self.pieces), pa.int32())
            return pa.table(
                {"piece": list(self.pieces.values()), "id": ids, "score": scores}
            )

        score_to_rank = {
            score: rank
            for rank, score in enumerate(sorted(set(self.scores), reverse=True))
        }
        ranks = {
            piece: score_to_rank[self.scores[i]] for i, piece in self.pieces.items()
        }
        rows = (
            {
                "piece": piece,
                "id": i,
                "rank": ranks[piece],
                "head": traces[0],
                "tail": traces[1],
            }
            for i, piece in self.pieces.items()
            if (traces := _trace_boundary_symbols(piece, ranks))
        )
        chunks = chunk_by_size(rows, lambda row: len(row["piece"]), limit=2**13)
        batches = [
            pa.RecordBatch.from_pylist(chunk, _MERGE_TABLE_SCHEMA)
            for _, chunk in chunks
        ]
        return pa.Table.from_batches(batches, _MERGE_TABLE_SCHEMA).combine_chunks()


def _trace_boundary_symbols(
    piece: str, ranks: dict[str, int]
) -> tuple[list | None, list | None] | None:
    """Replay a piece's BPE merges, recording its first and last symbols at each step."""
    if len(piece) == 1:
        return None, None
    symbols, max_rank = list(piece), -1
    traces = ([None] * len(piece), [None] * len(piece))
    while True:
        pairs = zip(symbols, symbols[1:])
        candidates = [
            (ranks[a + b], pos) for pos, (a, b) in enumerate(pairs) if a + b in ranks
        ]
        rank, pos = min(candidates, default=(NEVER_MERGED_RANK, 0))
        for trace, symbol in zip(traces, (symbols[0], symbols[-1]), strict=True):
            lifetime = trace[len(symbol) - 1] or {"made": max_rank, "lasts": rank}
            trace[len(symbol) - 1] = lifetime | {"lasts": max(lifetime["lasts"], rank)}
        if not candidates:
            return traces if len(symbols) == 1 else None
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        max_rank = max(max_rank, rank)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
