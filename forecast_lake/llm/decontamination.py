"""Detect and remove benchmark contamination in training documents.

Tasks build suffix automata from bounded-size partitions of the benchmark and write them to the
shared folder. Documents are then streamed through the automata map-side, without a shuffle. Each
task loads one automaton at a time, so benchmark size is not limited by memory.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.joins import unique_column_name
from forecast_lake.llm.suffix_automaton import SuffixAutomaton
from forecast_lake.llm.words import (
    ALPHANUMERIC,
    to_binary_array,
    extend,
    iter_chunk_slices,
    split_words,
)
from forecast_lake.scratch import create_scratch_folder
from forecast_lake.session import register_module_by_value
from forecast_lake.sources import folders
from forecast_lake.sources.files import open_folder, read_file, write_file

register_module_by_value(__name__)

_SCAN_BYTES = 4 * 2**20
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "clean_text": pa.binary(),
    }
)

# An automaton, the bigram hashes of its items, and the hashes of its single-word windows.
BenchmarkPart = tuple[SuffixAutomaton, pd.Index, pd.Index]


@dataclass
class _BenchmarkMatches:
    """The benchmark matches found in one text. ``ranges`` holds byte offsets."""

    n_words: int
    n_hit: int = 0
    longest_match: int = 0
    items: frozenset = frozenset()
    ranges: Iterable[tuple[int, int]] = ()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_percent: int = 100,
    part_bytes: int = 2**20,
) -> DataFrame:
    """Find word sequences that documents share with the ``benchmark`` (``item_id``, ``text``).

    Words are alphanumeric runs with A-Z lowercased; all non-ASCII characters count as letters. A
    shared sequence is a match if it has at least ``min_words`` words or covers ``min_item_percent``
    of its item. Adds ``n_words``, ``n_hit`` (matched words), ``longest_match``, the sorted
    ``item_ids`` as strings, the matched ``spans`` in code points, and ``clean_text``: the text with
    those spans removed. Removal repeats if the newly adjacent words form another match.

    Null and empty texts in either table have no words, and pass through to ``clean_text``
    unchanged. Items with the same id count as one item. An item with a null id still produces
    matches but is omitted from ``item_ids``.
    """
    if min_words < 1 or not 0 < min_item_percent <= 100:
        raise ValueError(
            "min_words must be positive, and min_item_percent from 1 to 100"
        )
    spark = docs.sparkSession
    uri = folders.to_uri(spark, create_scratch_folder(spark, "automata"))
    file_names = _write_automata(
        benchmark, uri, min_words, min_item_percent, part_bytes
    )

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def findings_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def load_part(file_name: str) -> BenchmarkPart:
            fields, bigrams, unigrams = pickle.loads(
                read_file(open_folder(uri), file_name)
            )
            return SuffixAutomaton(**fields), pd.Index(bigrams), pd.Index(unigrams)

        def scan(texts: pa.Array) -> list[_BenchmarkMatches]:
            chunks = (
                texts[chunk_slice]
                for chunk_slice in iter_chunk_slices(texts, _SCAN_BYTES)
            )
            return [
                matches
                for chunk in chunks
                for matches in _scan(chunk, map(load_part, file_names))
            ]

        for texts in batches:
            yield pa.array(
                _build_findings(to_binary_array(texts), scan), _FINDINGS_TYPE
            )

    findings_column = unique_column_name(docs, "_found")
    findings = F.col(findings_column)
    columns = {field.name: findings[field.name] for field in _FINDINGS_TYPE}
    columns["clean_text"] = F.coalesce(findings["clean_text"].cast("string"), "text")
    # Mark the UDF nondeterministic so that filtering on its output does not scan the texts twice.
    scanned_docs = docs.withColumn(
        findings_column, findings_udf.asNondeterministic()(text_or_empty())
    )
    return scanned_docs.withColumns(columns).drop(findings_column)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_percent: int = 50, **limits: int
) -> DataFrame:
    """Remove benchmark passages from ``text``, leaving all other columns unchanged.

    Documents in which more than ``max_hit_percent`` of the words match are dropped.
    """
    packed_docs = docs.select("text", F.struct("*").alias("row"))
    findings = find_contamination(packed_docs, benchmark, **limits)
    retained_docs = findings.where(
        100 * F.col("n_hit") <= max_hit_percent * F.col("n_words")
    )
    return retained_docs.select(
        F.col("row").withField("text", F.col("clean_text")).alias("row")
    ).select("row.*")


def _write_automata(
    benchmark: DataFrame,
    uri: str,
    min_words: int,
    min_item_percent: int,
    part_bytes: int,
) -> list[str]:
    """Write one automaton per ``part_bytes`` of benchmark items and return the file names."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    n_parts = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // part_bytes + 1

    def write_automaton(part: pa.Table) -> pa.Table:
        words = split_words(part["text"], ALPHANUMERIC)
        hashes = words.hashes()
        item_lengths = np.diff(words.bounds)
        window_sizes = np.minimum(-(-item_lengths * min_item_percent // 100), min_words)
        item_hashes = [item.tolist() for item in np.split(hashes, words.bounds[1:-1])]
        automaton = SuffixAutomaton.of_items(
            list(
                zip(
                    part["item_id"].to_pylist(),
                    item_hashes,
                    window_sizes.tolist(),
                    strict=True,
                )
            )
        )
        bigrams = np.unique(extend(hashes[:-1], hashes[1:]))
        unigrams = np.unique(hashes[np.repeat(window_sizes == 1, item_lengths)])
        file_name = f"{part['part'][0]}.automaton"
        write_file(
            open_folder(uri),
            file_name,
            pickle.dumps((vars(automaton), bigrams, unigrams)),
        )
        return pa.table({"name": [file_name]})

    partitioned_items = items.distinct().withColumn(
        "part", F.pmod(F.xxhash64("*"), F.lit(n_parts))
    )
    return [
        name
        for (name,) in partitioned_items.groupBy("part")
        .applyInArrow(write_automaton, "name string")
        .collect()
    ]


def _build_findings(
    texts: pa.Array, scan: Callable[[pa.Array], list[_BenchmarkMatches]]
) -> list[dict]:
    """Return one ``_FINDINGS_TYPE`` row per text. ``clean_text`` is null if nothing was removed."""
    rows, rows_to_rescan = [], []
    for index, matches in enumerate(scan(texts)):
        item_ids = sorted(matches.items - {None})
        rows.append(
            vars(matches) | {"item_ids": item_ids, "spans": [], "clean_text": None}
        )
        if matches.n_hit:
            text = texts[index].as_py()
            rows[-1] |= {
                "spans": _to_code_point_spans(text, matches.ranges),
                "clean_text": _remove_byte_ranges(text, matches.ranges),
            }
            rows_to_rescan.append(rows[-1])
    while rows_to_rescan:
        new_matches = scan(
            pa.array([row["clean_text"] for row in rows_to_rescan], pa.large_binary())
        )
        for row, matches in zip(rows_to_rescan, new_matches, strict=True):
            row["clean_text"] = _remove_byte_ranges(row["clean_text"], matches.ranges)
        rows_to_rescan = [
            row
            for row, matches in zip(rows_to_rescan, new_matches, strict=True)
            if matches.n_hit
        ]
    return rows


def _scan(texts: pa.Array, parts: Iterable[BenchmarkPart]) -> list[_BenchmarkMatches]:
    """Stream the words of each text through every automaton and return the matches per text."""
    words = split_words(texts, ALPHANUMERIC)
    hashes, bounds = words.hashes(), words.bounds
    results = [_BenchmarkMatches(n_words) for n_words in np.diff(bounds).tolist()]
    is_matched = np.zeros(len(hashes), bool)

    for automaton, bigrams, unigrams in parts:
        for run_start, run_end in _find_candidate_runs(
            hashes, bounds, bigrams, unigrams, automaton.shortest
        ):
            windows, longest = set(), 0
            states = automaton.stream(hashes[run_start:run_end].tolist())
            for end, (state, length) in enumerate(states, run_start + 1):
                for window in automaton.windows_ending(state, length):
                    is_matched[end - window[1] : end] = True
                    windows.add(window)
                    longest = max(longest, length)
            if windows:
                matches = results[np.searchsorted(bounds, run_start, "right") - 1]
                matches.items = matches.items.union(
                    *(automaton.windows[s][n] for s, n in windows)
                )
                matches.longest_match = max(matches.longest_match, longest)

    for index, matches in enumerate(results):
        if matches.items:
            text_mask = is_matched[bounds[index] : bounds[index + 1]]
            span_bounds = bounds[index] + np.flatnonzero(
                np.diff(text_mask, prepend=False, append=False)
            )
            ranges = np.stack(
                [words.starts[span_bounds[0::2]], words.ends[span_bounds[1::2] - 1]],
                axis=1,
            )
            matches.n_hit, matches.ranges = (
                int(text_mask.sum()),
                (ranges - words.text_starts[index]).tolist(),
            )
    return results


def _find_candidate_runs(
    hashes: np.ndarray,
    bounds: np.ndarray,
    bigrams: pd.Index,
    unigrams: pd.Index,
    min_window_size: int,
) -> Iterator[tuple[int, int]]:
    """Return the word ranges that could contain a matching window.

    A match cannot span a bigram that appears in no benchmark item. Splitting the texts at those
    bigrams produces runs that are nearly all too short to match and can be skipped.
    """
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = bigrams.get_indexer(extend(hashes[:-1], hashes[1:])) < 0
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    is_candidate = np.diff(run_bounds) >= max(min_window_size, 2)
    if len(unigrams):
        is_candidate |= unigrams.get_indexer(hashes[run_bounds[:-1]]) >= 0
    return zip(
        run_bounds[:-1][is_candidate].tolist(),
        run_bounds[1:][is_candidate].tolist(),
        strict=True,
    )


def _remove_byte_ranges(text: bytes, ranges: Iterable[tuple[int, int]]) -> bytes:
    offsets = [
        0,
        *(offset for byte_range in ranges for offset in byte_range),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(offsets[0::2], offsets[1::2], strict=True)
    )


def _to_code_point_spans(text: bytes, ranges: Iterable[tuple[int, int]]) -> list[dict]:
    """Convert UTF-8 byte ranges to code point spans."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 2)
    spans = np.array(ranges) - np.searchsorted(continuation_offsets, ranges)
    return [{"start": start, "end": end} for start, end in spans.tolist()]
