"""Detect credentials and distinguish real ones from examples, using only DataFrame operations.

A regex cannot distinguish a leaked key from one in a tutorial, so corpus frequency is used: an
example is copied by many unrelated owners, while a real credential has a single owner. Candidates
are compared by their SHA-256, so no plaintext secret is ever shuffled or written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import let
from forecast_lake.llm.joins import hash_columns, salted_join, row_key, enrich_rows
from forecast_lake.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose leftmost, non-overlapping matches are candidate secrets.

    The secret is capture group ``group`` and must have at least ``min_length`` characters. Matches
    of a ``certain`` detector are always reported; others only if they are classified as live.
    """

    kind: str
    pattern: str
    certain: bool
    group: int = 0
    min_length: int = 1


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        certain=True,
        group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", certain=True),
    Detector("hex", "[0-9a-f]{24,}", certain=True),
    Detector(
        "login", r"://[^\s/:@]++:([^\s/@]++)@", certain=False, group=1, min_length=8
    ),
    Detector("opaque", "[A-Za-z0-9+_-]{24,}", certain=False),
)
PLACEHOLDER = (
    "(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|12345|abcdef"
)

_SPAN_FIELDS = ("kind", "start", "end", "status", "n_repositories", "n_owners")
_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, status: string,"
    " n_repositories: bigint, n_owners: bigint>>"
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    *,
    example_owners: int = 3,
    example_repositories: int = 10,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Add ``secrets``: the spans found in each text, sorted by start and then by detector order.

    A span covers a whole match, in zero-based code points with ``end`` exclusive. It includes the
    corpus-wide counts of distinct repositories and owners that contain its secret, and a status:

    - ``example``: found under at least ``example_owners`` owners, or under multiple owners in at
      least ``example_repositories`` repositories. A secret with a single owner is never an
      example, however often it occurs;
    - ``live``: not an example, and it looks generated;
    - ``weak``: neither, such as a plain word or a placeholder.

    Null and empty texts have no spans. Nulls count as one owner and one repository. Duplicate rows
    do not affect the counts and all get the same spans.
    """
    key = row_key(repository_col, owner_col, "text")
    candidates = materialize(
        _extract_candidates(docs, key, repository_col, owner_col, detectors)
    )

    # Aggregate in stages, dropping one key column each time, to avoid skew from very common secrets.
    per_repository = candidates.groupBy("secret", "owner", "repository").count()
    per_owner = per_repository.groupBy("secret", "owner").agg(
        F.sum("count").alias("count"), F.count("*").alias("n_repositories")
    )
    per_secret = per_owner.groupBy("secret").agg(
        F.sum("count").alias("count"),
        F.sum("n_repositories").alias("n_repositories"),
        F.count("*").alias("n_owners"),
    )
    is_example = (F.col("n_owners") >= example_owners) | (
        (F.col("n_owners") > 1) & (F.col("n_repositories") >= example_repositories)
    )
    status = (
        F.when(is_example, "example").when(F.col("generated"), "live").otherwise("weak")
    )
    classified = salted_join(
        candidates,
        materialize(per_secret),
        ["secret"],
        count="count",
        spread=F.col("key"),
    ).withColumn("status", status)

    sortable_span = F.struct("start", "detector", F.struct(*_SPAN_FIELDS).alias("span"))
    reported = classified.filter(F.col("certain") | (F.col("status") == "live"))
    spans = reported.groupBy("key").agg(
        F.sort_array(F.collect_list(sortable_span)).alias("spans")
    )
    return enrich_rows(
        docs,
        key,
        materialize(spans),
        lambda matched: {
            "secrets": F.coalesce(matched["spans"]["span"], F.array().cast(_SPANS_TYPE))
        },
    )


def looks_generated(secret: Column) -> Column:
    """Check that a value has letters, digits, enough distinct characters and no placeholder text."""
    has_varied_chars = F.size(F.array_distinct(F.split(secret, ""))) >= 7
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(PLACEHOLDER)
        & has_varied_chars
    )


def _extract_candidates(
    docs: DataFrame,
    key: Column,
    repository_col: str,
    owner_col: str,
    detectors: Sequence[Detector],
) -> DataFrame:
    """Return one row per candidate match, with its span and the hash of its secret."""
    match_array = F.concat(
        *[_find_matches(F.col("text"), *indexed) for indexed in enumerate(detectors)]
    )
    keyed = docs.select(
        key.alias("key"),
        hash_columns(repository_col).alias("repository"),
        hash_columns(owner_col).alias("owner"),
        "text",
    )
    matches = keyed.select("key", "repository", "owner", F.inline(match_array))

    # Both windows are partitioned by document.
    offset_window = Window.partitionBy("key", "detector").orderBy("number")
    coverage_window = Window.partitionBy("key").orderBy("start")
    spans = (
        matches.repartition("key")
        .distinct()
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(offset_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("long_enough")
        .withColumn(
            "covered_to",
            F.max(F.when(F.col("certain"), F.col("end"))).over(coverage_window),
        )
    )
    is_uncovered = F.col("end") > F.coalesce("covered_to", F.lit(0))
    return spans.filter(F.col("certain") | (F.col("generated") & is_uncovered)).drop(
        "number", "gap", "length", "long_enough", "covered_to"
    )


def _find_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return a detector's matches, each with its ``gap`` from the previous one to derive offsets."""

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        secret = F.regexp_extract(match, detector.pattern, detector.group)
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.certain).alias("certain"),
            index.alias("number"),
            F.length(gaps[index]).alias("gap"),
            F.length(match).alias("length"),
            (F.length(secret) >= detector.min_length).alias("long_enough"),
            looks_generated(secret).alias("generated"),
            F.unhex(F.sha2(secret, 256)).alias("secret"),
        )

    return let(
        F.regexp_extract_all(text, F.lit(detector.pattern), 0),
        lambda matches: let(
            F.when(F.array_size(matches) > 0, F.split(text, detector.pattern)),
            lambda gaps: F.transform(
                matches, lambda match, index: build_match_struct(match, index, gaps)
            ),
        ),
    )
