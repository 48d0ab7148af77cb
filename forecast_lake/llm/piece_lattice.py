"""Subword segmentation with a join-based lattice and Viterbi decoding, entirely in Spark SQL.

Every substring of a word, up to the length of the longest piece, is joined to the piece table. The
matches form the edges of the word's lattice, and a single ``aggregate`` over them tracks the best
path to each position.

For a unigram model, the best path has the highest total score. A BPE model's scores only encode
merge order, so summing them would produce different ids from those used in training. However, the
BPE segmentation is the unique path in which no merge crosses the boundary between adjacent pieces
(Berglund and van der Merwe, 2023). The fold rejects such transitions and so recovers it exactly.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import constant_array, let
from forecast_lake.llm.piece_model import NEVER_MERGED_RANK, PieceModel
from forecast_lake.scratch import materialize

_ENDING_CHARS = 4
_UNKNOWN_PENALTY = 10.0


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the piece ``ids`` of each distinct, normalised ``word``.

    Cost is quadratic in word length. The piece table is broadcast, since its size is fixed by the
    model; rows that are already partitioned by ``word`` are not shuffled again.
    """
    pieces = materialize(
        words.sparkSession.createDataFrame(model.piece_table()).coalesce(1)
    )
    start, end = F.col("start"), F.col("end")

    # Limit candidate substrings to the length of the longest piece with the same suffix.
    suffix = F.right("piece", F.lit(_ENDING_CHARS)).alias("ending")
    max_length_by_suffix = pieces.groupBy(suffix).agg(
        F.max(F.length("piece")).alias("reach")
    )
    max_length = F.least(F.coalesce("reach", F.lit(_ENDING_CHARS - 1)), end)
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "ending",
            F.when(end >= _ENDING_CHARS, _word_slice(end - _ENDING_CHARS, end)),
        )
        .join(F.broadcast(max_length_by_suffix), "ending", "left")
        .withColumn("start", F.explode(F.sequence(end - max_length, end - 1)))
        .withColumn("piece", _word_slice(start, end))
    )
    # Keep out-of-vocabulary characters as edges with a null id.
    edges = substrings.join(F.broadcast(pieces), "piece", "left").filter(
        F.col("id").isNotNull() | (end - start == 1)
    )
    edge = F.struct("end", "start", *pieces.drop("piece").columns)
    lattices = edges.groupBy(*words.columns).agg(
        F.sort_array(F.collect_list(edge)).alias("edges")
    )

    def segment(edges: Column, starts: Column, ends: Column) -> Column:
        lattice = _Lattice(edges, starts, ends)
        best_edges = (
            _merge_order_edges(lattice)
            if model.is_bpe
            else _highest_score_edges(lattice, model)
        )
        return _trace_back(lattice, best_edges, model)

    def bind_and_segment(edges: Column) -> Column:
        starts, ends = edges["start"], edges["end"]
        return let(starts, lambda starts: let(ends, partial(segment, edges, starts)))

    return lattices.withColumn("ids", let(F.col("edges"), bind_and_segment)).drop(
        "edges"
    )


class _Lattice(NamedTuple):
    """A word's edges sorted by end position. Folds read ``starts`` and ``ends`` most often."""

    edges: Column
    starts: Column
    ends: Column

    @property
    def numbers(self) -> Column:
        return F.sequence(F.lit(0), F.size(self.edges) - 1, F.lit(1))


def _word_slice(start: Column, end: Column) -> Column:
    return F.substring("word", start + 1, end - start)


def _highest_score_edges(lattice: _Lattice, model: PieceModel) -> Column:
    """Run unigram Viterbi and return the last edge of the best path to each character.

    Ties are broken in favour of the path with the longer last piece.
    """
    edges, starts, ends = lattice
    unknown_score = min(model.scores[i] for i in model.pieces) - _UNKNOWN_PENALTY

    def relax(best: Column, edge: Column) -> Column:
        prefix_score = F.coalesce(F.get(best, starts[edge] - 1)["score"], F.lit(0.0))
        score = prefix_score + F.coalesce(edges[edge]["score"], F.lit(unknown_score))
        candidate = F.struct(score.alias("score"), edge.alias("edge"))
        keep_current = F.get(best, ends[edge] - 1)["score"] >= score
        prev_entries = F.slice(best, 1, ends[edge] - 1)
        return F.when(keep_current, best).otherwise(
            F.array_append(prev_entries, candidate)
        )

    initial = F.array().cast("array<struct<score: double, edge: int>>")
    return F.aggregate(lattice.numbers, initial, relax)["edge"]


def _merge_order_edges(lattice: _Lattice) -> Column:
    """Run BPE Viterbi and return the last edge of the only valid path to each character."""
    edges, starts, ends = lattice
    single_char_tail = constant_array(
        [{"made": -1, "lasts": NEVER_MERGED_RANK}], "struct<made: int, lasts: int>"
    )

    def relax(best: Column, edge: Column) -> Column:
        boundary = starts[edge]
        prev_edge = best[boundary - 1]

        def merges_across_boundary(merge: Column) -> Column:
            left = F.get(
                F.coalesce(edges[prev_edge]["tail"], single_char_tail),
                boundary - starts[merge] - 1,
            )
            right = F.get(edges[edge]["head"], ends[merge] - boundary - 1)
            spans_boundary = (starts[merge] < boundary) & (ends[merge] > boundary)
            return spans_boundary & _would_merge(left, right, edges[merge]["rank"])

        # Edges are sorted by end, so any merge across the boundary lies between the two pieces.
        # The single-character edge sorts last and is the fallback if no longer piece was accepted.
        has_conflict = F.exists(
            F.sequence(prev_edge + 1, edge - 1, F.lit(1)), merges_across_boundary
        )
        is_unresolved = F.size(best) < ends[edge]
        accept = is_unresolved & (
            (ends[edge] - boundary == 1) | (boundary == 0) | ~has_conflict
        )
        return F.when(accept, F.array_append(best, edge)).otherwise(best)

    return F.aggregate(lattice.numbers, F.array().cast("array<int>"), relax)


def _trace_back(lattice: _Lattice, best_edges: Column, model: PieceModel) -> Column:
    """Backtrack from the word's end through ``best_edges`` and return the path's token ids."""
    edges, starts, ends = lattice

    def prepend(path: Column, edge: Column) -> Column:
        is_on_path = (F.size(path) == 0) | (ends[edge] == starts[F.get(path, 0)])
        return F.when(is_on_path, F.array_prepend(path, edge)).otherwise(path)

    path = F.aggregate(F.reverse(best_edges), F.array().cast("array<int>"), prepend)
    return F.flatten(
        F.transform(path, lambda edge: _edge_token_ids(edges[edge], model))
    )


def _would_merge(left: Column, right: Column, rank: Column) -> Column:
    """Check whether two adjacent symbols coexist and merge before another merge consumes either.

    A null argument means there is no such symbol. Merges of equal rank apply left to right.
    """
    return (
        (rank <= F.coalesce(right["lasts"], F.lit(-1)))
        & (rank < F.coalesce(left["lasts"], F.lit(-1)))
        & (left["made"] <= F.greatest(right["made"], right["lasts"]))
        & (right["made"] < F.greatest(left["made"], left["lasts"]))
    )


def _edge_token_ids(edge: Column, model: PieceModel) -> Column:
    """Return an edge's token ids. Unknown characters use byte fallback, or else the unknown id."""
    fallback_ids = F.array(F.lit(model.unknown_id))
    if model.byte_ids:
        hex_digits = F.hex(_word_slice(edge["start"], edge["end"]))
        fallback_ids = F.transform(
            F.regexp_extract_all(hex_digits, F.lit(".."), 0),
            lambda byte: constant_array(model.byte_ids, "int")[
                F.conv(byte, 16, 10).cast("int")
            ],
        )
    return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(fallback_ids)
