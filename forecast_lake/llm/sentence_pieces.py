"""Encode a corpus to SentencePiece ids and decode it back to text.

Normalised texts are split into words at boundaries that no piece can span. Each distinct word is
segmented once by ``piece_lattice``. A bounded number of frequent words, covering nearly all word
occurrences, is then broadcast; the ids of all other words are joined back to their documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.joins import (
    unique_column_name,
    salted_join,
    most_frequent,
    row_key,
    enrich_rows,
)
from forecast_lake.llm.piece_lattice import segment_words
from forecast_lake.llm.piece_model import SPACE, PieceModel
from forecast_lake.llm.stored import materialize_with_cleanup
from forecast_lake.llm.words import (
    CHUNK_BYTES,
    Words,
    to_binary_array,
    get_buffers,
    counts_to_offsets,
    iter_chunk_slices,
    chunk_text_batches,
    view_unaligned,
)
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

_MAX_BROADCAST_WORD_LENGTH = 32

# A task's lattices fit in memory, so Spark need not fall back to sort-based aggregation of edges.
_CHARS_PER_TASK = 100_000
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000"
}

# Appending these fields to a serialised model disables its normalisation and its leading space.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    broadcast_words: int = 2**20,
    lattice_chars: int = 128,
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``round_trips``: whether they decode to the original.

    The ids match those of the SentencePiece library, without BOS or EOS tokens. A text fails the
    round trip if the model's normalisation changes it, as every model does with U+2581. The rare
    words of more than ``lattice_chars`` characters, whose lattices would be too large for one
    row, are segmented by the library itself. Neither ``broadcast_words`` nor ``lattice_chars``
    affects the result.

    Null and empty texts have no ids and count as round trips. Rows with null document ids and
    duplicate rows are encoded like any other.
    """
    coder = _Coder.of(model)
    texts = docs.select(row_key("text").alias("key"), text_or_empty().alias("text"))
    lexicon = _build_lexicon(texts, model, coder, lattice_chars)
    short_words = lexicon.where(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    frequent_words = (
        most_frequent(short_words, broadcast_words).select("hash", "ids").toArrow()
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent_words["hash"].to_numpy().view(np.uint64)),
            frequent_words["ids"].combine_chunks(),
        )
    )

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words = coder.words(batch["text"])
            rare_indices = np.flatnonzero(
                broadcast_lookup.value[0].get_indexer(words.hashes()) < 0
            )
            offsets = np.searchsorted(rare_indices, words.bounds)
            word_lists = pa.ListArray.from_arrays(
                offsets, _as_binary_array(words).take(rare_indices).cast(pa.string())
            )
            yield pa.record_batch({"key": batch["key"], "words": word_lists})

    @F.arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
        )

    @F.arrow_udf("struct<token_ids: array<int>, round_trips: boolean>")
    def assemble(compressed: pa.Array, rare_ids: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        results = []
        for chunk in iter_chunk_slices(compressed, CHUNK_BYTES // 2):
            texts = pa.array(
                map(decompress, compressed[chunk].to_pylist()), pa.large_binary()
            )
            ids = coder.assemble(
                texts, *broadcast_lookup.value, rare_ids[chunk].flatten()
            )
            fields = {
                "token_ids": ids,
                "round_trips": pc.equal(coder.decode(ids), texts),
            }
            results.append(pa.record_batch(fields).to_struct_array())
        return pa.concat_arrays(results)

    rare_words = texts.mapInArrow(
        extract_rare_words, f"key {dict(texts.dtypes)['key']}, words array<string>"
    )
    key_col = unique_column_name(docs, "_row")
    encoded_col = unique_column_name(docs, "_encoded")
    # Compress the texts before their only shuffle.
    compressed_docs = docs.withColumns(
        {key_col: row_key("text"), "text": compress(text_or_empty())}
    )
    joined = enrich_rows(
        compressed_docs,
        F.col(key_col),
        _encode_rare_words(rare_words, lexicon),
        lambda matched: {encoded_col: assemble("text", matched["ids"])},
    )
    results = {name: F.col(encoded_col)[name] for name in ("token_ids", "round_trips")}
    return joined.withColumns(results).drop("text", key_col, encoded_col)


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    Null and empty lists decode to an empty string, and control ids are skipped. Null and
    out-of-vocabulary ids are treated as the unknown id. Invalid UTF-8 bytes become U+FFFD.
    """
    coder = _Coder.of(model)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return coder.decode(ids).cast(pa.binary())

    decoded = decode(F.col("token_ids").cast("array<int>")).cast("string")
    return df.withColumn("text", F.make_valid_utf8(decoded))


@dataclass(frozen=True)
class _Coder:
    """The model data needed on executors. ``joins`` flags the byte pairs that a piece can span."""

    proto: bytes
    joins: np.ndarray
    surfaces: pa.Array
    opens_with_space: np.ndarray
    unknown_id: int

    @classmethod
    def of(cls, model: PieceModel) -> "_Coder":
        joins = np.zeros((256, 256), bool)
        joins[0x80:0xC0] = True
        opens_with_space = np.zeros(len(model.surfaces), bool)
        for piece_id, piece in model.pieces.items():
            surface = model.surfaces[piece_id]
            joins[list(surface[1:]), list(surface[:-1])] = True
            opens_with_space[piece_id] = model.adds_space and piece.startswith(" ")
        # The second half holds the start-of-text surface forms, without the added leading space.
        stripped = [
            surface[int(has_space) :]
            for surface, has_space in zip(model.surfaces, opens_with_space)
        ]
        surfaces = pa.array(model.surfaces + stripped, pa.large_binary())
        return cls(
            model.proto, joins.ravel(), surfaces, opens_with_space, model.unknown_id
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.proto)

    def words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them into contiguous words that cover every byte."""
        space = SPACE.encode()
        normalise = self._processor.normalize
        normalised = [
            normalise(text).replace(space, b" ")
            for text in to_binary_array(texts).to_pylist()
        ]
        data, text_starts = get_buffers(pa.array(normalised, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:] = ~self.joins.take(view_unaligned(data, "<u2"))
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(data, text_starts, boundaries[:-1], boundaries[1:])

    def assemble(
        self,
        texts: pa.Array,
        frequent_hashes: pd.Index,
        frequent_ids: pa.Array,
        rare_ids: pa.Array,
    ) -> pa.ListArray:
        """Build each text's ids from the frequent-word lookup and ``rare_ids`` in text order."""
        words = self.words(texts)
        word_codes, unique_hashes = pd.factorize(words.hashes())
        frequent_indices = frequent_hashes.get_indexer(unique_hashes)
        word_codes[(frequent_indices < 0)[word_codes]] = len(unique_hashes) + np.arange(
            len(rare_ids)
        )
        known_ids = frequent_ids.take(
            pa.array(frequent_indices, mask=frequent_indices < 0)
        )
        lookup = pa.concat_arrays([known_ids, rare_ids.cast(frequent_ids.type)])
        ids_per_word = lookup.take(word_codes)
        ids = ids_per_word.flatten().to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[words.bounds]

        # Collapse consecutive unknown ids within a text into one.
        unknown_positions = np.flatnonzero(ids == self.unknown_id)
        repeat_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        offsets = offsets - np.searchsorted(repeat_positions, offsets)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, repeat_positions))

    def decode(self, id_lists: pa.Array) -> pa.LargeBinaryArray:
        """Decode each list of ids to bytes, dropping the leading space added during encoding."""
        vocab_size = len(self.opens_with_space)
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id)
        non_empty_positions = np.flatnonzero(
            pc.binary_length(self.surfaces).to_numpy().astype(bool)[ids]
        )
        first_indices = np.searchsorted(non_empty_positions, offsets)
        ids[
            non_empty_positions[first_indices[:-1][np.diff(first_indices) > 0]]
        ] += vocab_size
        surface_lists = pa.LargeListArray.from_arrays(offsets, self.surfaces.take(ids))
        return pc.binary_join(surface_lists, pa.scalar(b"", pa.large_binary()))


def _as_binary_array(words: Words) -> pa.LargeBinaryArray:
    """View words as a binary array without copying their bytes. The words must be contiguous."""
    offsets = np.append(words.starts, len(words.data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.data)]
    return pa.Array.from_buffers(pa.large_binary(), len(words.starts), buffers)


def _build_lexicon(
    texts: DataFrame, model: PieceModel, coder: _Coder, lattice_chars: int
) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``hash``, ``count`` and piece ``ids``."""
    proto = model.proto

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, 4 * CHUNK_BYTES):
            words = coder.words(batch["text"])
            word_codes, hashes = pd.factorize(words.hashes())
            representative_indices = np.empty(len(hashes), np.int64)
            representative_indices[word_codes] = np.arange(len(word_codes))
            unique_words = (
                _as_binary_array(words).take(representative_indices).cast(pa.string())
            )
            yield pa.record_batch(
                {
                    "word": unique_words,
                    "hash": hashes.view(np.int64),
                    "count": np.bincount(word_codes),
                }
            )

    @F.arrow_udf("array<int>")
    def encode_with_library(words: pa.Array) -> pa.Array:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=proto + _IDENTITY_NORMALIZER_SPEC
        )
        return pa.array(
            processor.encode(words.to_pylist(), num_threads=1), pa.list_(pa.int32())
        )

    counts = texts.select("text").mapInArrow(
        count_words, "word string, hash bigint, count bigint"
    )
    words = materialize_with_cleanup(
        counts.groupBy("word", "hash").agg(F.sum("count").alias("count"))
    )
    fits_lattice = F.length("word") <= lattice_chars
    n_chars = words.where(fits_lattice).agg(F.sum(F.length("word"))).first()[0] or 0
    repartitioned = words.where(fits_lattice).repartition(
        n_chars // _CHARS_PER_TASK + 1, "word"
    )
    oversized = words.where(~fits_lattice).withColumn(
        "ids", encode_with_library("word")
    )
    return materialize_with_cleanup(
        segment_words(repartitioned, model).unionByName(oversized), _HASH_AGGREGATE_CONF
    )


def _encode_rare_words(rare_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Look up the ``ids`` of the rare ``words`` for each document ``key``, preserving word order."""
    exploded = rare_words.select("key", F.posexplode("words").alias("position", "word"))
    joined = salted_join(
        exploded, lexicon, ["word"], count="count", spread=F.col("key")
    )
    deduplicated = joined.select("key", "position", "ids").repartition("key").distinct()
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    return materialize_with_cleanup(
        deduplicated.groupBy("key").agg(ordered_ids.alias("ids"))
    )
