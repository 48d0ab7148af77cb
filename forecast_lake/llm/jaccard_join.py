"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

A single tree over the whole corpus would have every bit set near its root and would prune nothing.
Instead, Spark first groups candidate documents, and a task builds a tree for each bounded-size
tile of candidates:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a prefix token are assigned to a candidate *pool*. Every similar pair
   co-occurs in at least one pool.
3. Pools are split into tiles, and each tile is self-joined by ``signature_tree.similar_sets``.

Text is split into words on ASCII whitespace, with A-Z lowercased. Shingles are compared by their
64-bit hashes. Pools, tiles and candidate lists are never truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import text_or_empty
from forecast_lake.llm.joins import hash_columns, salted_join
from forecast_lake.llm.shingles import build_set_profiles, build_shingle_sets
from forecast_lake.llm.signature_tree import similar_sets
from forecast_lake.llm.stored import materialize_with_cleanup
from forecast_lake.operators.components import connected_components
from forecast_lake.session import register_module_by_value

register_module_by_value(__name__)

_LINKS_SCHEMA = "doc_id bigint, other_id bigint, n_shared bigint, n_union bigint"
_MAX_BLOCK_DOCUMENTS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words`` and minimum Jaccard similarity in ``percent`` for a match.

    Each task joins two blocks of about ``block_shingles`` shingles each.
    """

    words: int = 5
    percent: int = 80
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``representative_id`` and ``component_id`` for each row.

    The representative is the smallest integer id with an identical shingle set. The component id is
    the smallest id in the same connected component of the similarity graph. Pairs that are already
    connected are not compared, so a huge group of near-duplicates is processed in linear time.

    A text shorter than the shingle length counts as one shingle. Rows with a null id or with null
    or empty text match nothing and keep their own id. Rows with the same id form one node, and
    duplicate rows get the same result.
    """
    return _compute_groups(docs, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows with the smallest id in each ``group_near_duplicates`` group, unchanged.

    Rows with the same id and text are deduplicated.
    """
    duplicates = _compute_groups(docs, similarity).filter(
        F.col("doc_id") != F.col("component_id")
    )
    packed_docs = docs.select(_key().alias("key"), F.struct("*").alias("row"))
    retained_docs = packed_docs.join(
        duplicates.select("key").hint("merge"), "key", "left_anti"
    )
    return retained_docs.dropDuplicates(["key"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each pair of similar representatives once, with ``doc_id <= other_id``.

    ``n_shared`` and ``n_union`` are the intersection and union sizes of their shingle sets. Large
    near-duplicate groups produce very many pairs; use ``group_near_duplicates`` unless you need
    the pairs themselves.
    """
    join = _Join.prepare(docs, similarity)
    members = join.members.withColumns(
        {"group": F.lit(None).cast("long"), "settled": F.lit(False)}
    )
    return join.links(_build_covering_tiles(members)).distinct()


@dataclass(frozen=True)
class _Join:
    """Materialized inputs to the signature tree join.

    ``rows`` holds each input row's ``key``, ``size`` and ``representative_id``. ``members`` holds
    the representatives in each ``pool``, where ``load`` is the fraction of a block each occupies.
    ``texts`` holds the texts of those members.
    """

    similarity: SimilarityConfig
    rows: DataFrame
    members: DataFrame
    texts: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, similarity: SimilarityConfig) -> "_Join":
        texts = docs.select(_key().alias("key"), text_or_empty().alias("text"))
        profiles = materialize_with_cleanup(
            build_set_profiles(texts, similarity.words, similarity.percent)
        )
        doc_id = F.col("key.doc_id")
        is_matchable = (F.col("size") > 0) & doc_id.isNotNull()
        exact_duplicates = materialize_with_cleanup(
            profiles.groupBy("fingerprint")
            .agg(
                F.min(F.when(is_matchable, doc_id)).alias("first"),
                F.count("*").alias("n"),
            )
            .filter("n > 1")
        )
        rows = salted_join(
            profiles,
            exact_duplicates,
            ["fingerprint"],
            count="n",
            spread=F.col("key"),
            how="left",
        ).withColumn(
            "representative_id",
            F.coalesce(F.when(is_matchable, F.col("first")), doc_id),
        )

        members = _build_candidate_pools(
            rows.filter(F.col("representative_id") == doc_id)
        )
        block_fraction = F.least(F.col("size") / similarity.block_shingles, F.lit(1))
        load = F.greatest(block_fraction, F.lit(1 / _MAX_BLOCK_DOCUMENTS))
        members = materialize_with_cleanup(
            members.select("pool", "key", load.alias("load"))
        )
        member_keys = members.select("key").distinct().hint("shuffle_hash")
        texts = materialize_with_cleanup(
            texts.join(member_keys, "key", "left_semi").distinct()
        )
        return cls(
            similarity, rows.select("key", "size", "representative_id"), members, texts
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Find similar pairs in each ``pool`` and ``tile``, exhaustively if ``group`` is null."""
        shingle_length = self.similarity.words
        threshold_percent = self.similarity.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            shingles, offsets = build_shingle_sets(tile["text"], shingle_length)
            groups = None if tile["group"].null_count else tile["group"].to_numpy()
            pairs = list(similar_sets(shingles, offsets, threshold_percent, groups))
            left, right, n_shared = np.array(pairs, np.int64).reshape(-1, 3).T
            ids = tile["doc_id"].to_numpy()
            sizes = np.diff(offsets)
            return pa.table(
                {
                    "doc_id": np.minimum(ids[left], ids[right]),
                    "other_id": np.maximum(ids[left], ids[right]),
                    "n_shared": n_shared,
                    "n_union": sizes[left] + sizes[right] - n_shared,
                }
            )

        tiles_with_text = tiles.join(self.texts, "key").select(
            "pool", "tile", "key.doc_id", "group", "text"
        )
        return tiles_with_text.groupBy("pool", "tile").applyInArrow(
            join_tile, _LINKS_SCHEMA
        )


def _key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        hash_columns("text").alias("content"),
    )


def _compute_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find connected components from random tiles, then compare unresolved pairs in large pools."""
    join = _Join.prepare(docs, similarity)
    pool_stats = join.members.groupBy("pool").agg(
        F.count("*").alias("n"), F.ceil(F.sum("load")).alias("blocks")
    )
    members = _join_pool_stats(join.members, pool_stats).withColumn(
        "group", F.col("key.doc_id")
    )

    # Two independent hash partitionings overlap, which connects near-duplicate groups of any size.
    n_blocks = F.col("blocks")
    tile_ids = [
        seed * n_blocks + F.pmod(F.xxhash64("key", F.lit(seed)), n_blocks)
        for seed in range(2)
    ]
    tiles = F.when(n_blocks > 1, F.array(*tile_ids)).otherwise(F.array(F.lit(0)))
    links = materialize_with_cleanup(
        join.links(members.withColumn("tile", F.explode(tiles)))
    )
    components = _find_components(links)

    large_pool_members = materialize_with_cleanup(
        members.filter(n_blocks > 1).select("pool", "key", "load", "group")
    )
    if not large_pool_members.isEmpty():
        grouped_members = materialize_with_cleanup(
            _relabel(large_pool_members, "group", components)
        )
        group_counts = grouped_members.groupBy("pool", "group").count()
        largest_groups = group_counts.groupBy("pool").agg(
            F.sum("count").alias("n"),
            F.max(F.struct("count", "group"))["group"].alias("main"),
        )
        flagged_members = _join_pool_stats(grouped_members, largest_groups).withColumn(
            "settled", F.col("group") == F.col("main")
        )
        components = _find_components(
            links.unionByName(join.links(_build_covering_tiles(flagged_members)))
        )

    rows = materialize_with_cleanup(
        join.rows.withColumn("component_id", F.col("representative_id"))
    )
    return _relabel(rows, "component_id", components).select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        "representative_id",
        "component_id",
    )


def _build_candidate_pools(profiles: DataFrame) -> DataFrame:
    """Assign shingle sets to candidate pools, returning ``pool``, ``key`` and ``size``.

    Similar sets share more than ``spare`` prefix tokens, so each set can drop its ``spare`` most
    frequent ones, which removes most false positives. Near-duplicates would still co-occur under
    dozens of tokens. To avoid that, each set takes its most frequent remaining token as its
    ``home``, and all sets containing a token are assigned to the ``home`` with the largest total
    set size among them. A near-duplicate group thus ends up in a single pool, along with any sets
    that share one of its tokens by chance.
    """
    set_id = F.monotonically_increasing_id().alias("number")
    profiles = materialize_with_cleanup(
        profiles.select(set_id, "key", "size", "spare", "prefix")
    )
    tokens = profiles.select("number", F.explode("prefix").alias("token"))
    shared_tokens = materialize_with_cleanup(
        tokens.groupBy("token").count().filter("count > 1")
    )
    ranked_prefixes = (
        salted_join(
            tokens, shared_tokens, ["token"], count="count", spread=F.col("number")
        )
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            )
        )
        .join(profiles.drop("prefix").hint("merge"), "number")
    )
    prefix_length = (F.size("tokens") - F.col("spare")).cast("int")
    postings = materialize_with_cleanup(
        ranked_prefixes.filter(prefix_length > 0)
        .withColumn("home", F.element_at("tokens", prefix_length))
        .select(
            "key",
            "size",
            "home",
            F.explode(F.slice("tokens", 1, prefix_length)).alias("token"),
        )
    )
    pool_id = F.max(F.struct("size", "home"))["home"]
    token_pools = materialize_with_cleanup(
        postings.groupBy("token", "home")
        .agg(F.count("*").alias("count"), F.sum("size").alias("size"))
        .groupBy("token")
        .agg(pool_id.alias("pool"), F.sum("count").alias("count"))
        .filter("count > 1")
    )
    members = salted_join(
        postings, token_pools, ["token"], count="count", spread=F.col("key")
    )
    return members.select("pool", "key", "size").distinct()


def _build_covering_tiles(members: DataFrame) -> DataFrame:
    """Build two-block tiles covering every pair in a pool, unless both members are ``settled``."""
    is_settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    n_blocks = n_open + n_settled
    key_hash = F.xxhash64("key")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("load")).otherwise(0)))

    pool_stats = members.groupBy("pool").agg(
        F.count("*").alias("n"),
        count_blocks(~is_settled).alias("n_open"),
        count_blocks(is_settled).alias("n_settled"),
    )
    block = F.when(is_settled, n_open + F.pmod(key_hash, n_settled)).otherwise(
        F.pmod(key_hash, n_open)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_settled, n_open).otherwise(n_blocks) - 1
    )
    return (
        _join_pool_stats(members, pool_stats.filter(n_open > 0))
        .withColumns({"block": block, "partner": F.explode(partner_blocks)})
        .filter((F.col("block") != F.col("partner")) | (n_blocks == 1))
        .withColumn(
            "tile",
            F.least("block", "partner") * n_blocks + F.greatest("block", "partner"),
        )
    )


def _join_pool_stats(members: DataFrame, pool_stats: DataFrame) -> DataFrame:
    """Join members to ``pool_stats``, whose column ``n`` holds each pool's member count."""
    joined = salted_join(
        members,
        materialize_with_cleanup(pool_stats),
        ["pool"],
        count="n",
        spread=F.col("key"),
    )
    return joined.drop("n")


def _find_components(links: DataFrame) -> DataFrame:
    edges = links.select(F.lit(0), "doc_id", "other_id").toDF("graph", "node", "other")
    return materialize_with_cleanup(connected_components(edges).drop("graph"))


def _relabel(df: DataFrame, id_column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``id_column`` with its component id, leaving unlinked ids unchanged."""
    df = df.withColumn("node", F.col(id_column))
    component_lookup = materialize_with_cleanup(
        df.groupBy("node").count().join(components, "node")
    )
    joined = salted_join(
        df, component_lookup, ["node"], count="count", spread=F.col("key"), how="left"
    )
    return joined.withColumn(id_column, F.coalesce("component", id_column)).drop(
        "node", "count", "component"
    )
