"""Exact connected components of similar texts from candidate buckets, without enumerating each bucket's pairs.

Two texts are linked if they share a bucket and their shingle sets meet the similarity threshold. Only the
components matter, so texts that are already connected need no comparison:

1. Texts are partitioned into size-bounded tiles around a central text, and a task links the texts within a tile.
   This resolves a near-duplicate cluster of any size at linear cost.
2. A bucket that still spans multiple tiles and multiple components is unresolved. Its texts are retiled, with
   dedicated tiles for large components, and tiles that could still add a link are compared pairwise.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from panelcast.llm.arrays import RaggedArray, factorize
from panelcast.llm.batches import Columns, bounded_batches
from panelcast.llm.components import connected_components
from panelcast.llm.joins import filter_possible_matches, with_group_aggregates
from panelcast.llm.texts import Words, split_words
from panelcast.sources.folders import materialize

TILE_BYTES = 1 << 19
# Minimum weight of a text in bytes, which bounds the number of texts per tile.
MIN_BYTES = 256

# Takes the words of a batch and returns a function that filters a text's candidates to those that may be similar.
CandidateFilter = Callable[[Words], Callable[[int, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard index of their sets of word shingles is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def count_unshared_keys(keys: DataFrame) -> DataFrame:
    """Count the `key` values unique to each `owner` as `n_private`. Owners with none are omitted."""
    key_owners = keys.groupBy("key").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    return (
        key_owners.where("owner = last")
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )


def assign_node_ids(texts: DataFrame, uniqueness: Column) -> DataFrame:
    """Materialize distinct texts (`digest`, `text`) with unique `node` IDs that increase with `uniqueness`.

    `uniqueness` is the fraction of a text, from 0 to 1, that no other text shares. The smallest node of a bucket
    is therefore one of its most representative texts, which makes it a good tile centre.
    """
    node_id = shiftleft(ceil(uniqueness * 31), 58) + monotonically_increasing_id()
    weight = greatest(octet_length("text"), lit(MIN_BYTES))
    return materialize(
        texts.select(node_id.alias("node"), "digest", "text", weight.alias("weight")),
        "texts",
    )


class _ComparisonGroup:
    """A group of texts compared within one task. `rows` has `text`, `node`, `label` and `buckets` columns."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        similarity: SimilarityConfig,
        screen: CandidateFilter | None,
    ) -> None:
        self.rows = rows = rows.take(
            np.unique(rows["node"].to_numpy(), return_index=True)[1]
        )
        words = split_words(rows["text"])
        self.shingles = words.shingle_numbers(similarity.shingle_words).distinct()
        self.sizes, self.marked = self.shingles.sizes, np.zeros(
            self.shingles.values.max(initial=0) + 1, bool
        )
        self.plausible = screen(words) if screen else lambda _, candidates: candidates
        self.above, self.below = similarity.ratio

        buckets = factorize(rows["buckets"].flatten().to_numpy())
        self.buckets = RaggedArray.of_sizes(
            buckets, pc.list_value_length(rows["buckets"]).to_numpy()
        )
        self.members = RaggedArray.of_sizes(
            self.buckets.rows[np.argsort(buckets)], np.bincount(buckets)
        )

    def _candidates(self, text: int) -> np.ndarray:
        """Return the indices of earlier texts that share a bucket with `text`."""
        shares_bucket = np.zeros(len(self.rows), bool)
        shares_bucket[self.members.take(self.buckets[text]).values] = True
        return np.flatnonzero(shares_bucket[:text])

    def _verify(
        self, text: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that are similar to `text`, and their Jaccard similarities."""
        candidates = self.plausible(text, candidates)
        candidate_shingles = self.shingles.take(candidates)
        self.marked[self.shingles[text]] = True
        intersection_sizes = candidate_shingles.reduce(
            np.add, self.marked[candidate_shingles.values]
        )
        self.marked[self.shingles[text]] = False
        union_sizes = self.sizes[text] + self.sizes[candidates] - intersection_sizes
        is_similar = self.below * intersection_sizes >= self.above * union_sizes
        return candidates[is_similar], (intersection_sizes / union_sizes)[is_similar]

    def spanning_links(self) -> Iterator[Columns]:
        """Yield only the links needed to span the components, as pairs of labels."""
        old_labels = self.rows["label"].to_numpy()
        labels = old_labels.copy()
        for text in range(1, len(labels)):
            # One match usually connects the text to all remaining candidates, so start with few comparisons.
            candidates, step = self._candidates(text), 1
            while len(candidates := candidates[labels[candidates] != labels[text]]):
                linked_labels = {
                    labels[text],
                    *labels[self._verify(text, candidates[:step])[0]],
                }
                for label in linked_labels - {min_label := min(linked_labels)}:
                    labels[labels == label] = min_label
                candidates, step = candidates[step:], 8 * step
        yield {
            "high": old_labels[labels != old_labels],
            "low": labels[labels != old_labels],
        }

    def all_links(self) -> Iterator[Columns]:
        """Yield every pair of similar nodes that share a bucket."""
        nodes = self.rows["node"].to_numpy()
        for text in range(1, len(nodes)):
            matches, jaccard = self._verify(text, self._candidates(text))
            if len(matches):
                yield {
                    "high": np.full(len(matches), nodes[text]),
                    "low": nodes[matches],
                    "jaccard": jaccard,
                }


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by comparison group (`meeting`) into bounded batches that never split a group."""
    pending: list[pa.RecordBatch] = []
    for batch in bounded_batches(batches):
        group_ids = batch["meeting"].to_numpy()
        split = (
            int(np.searchsorted(group_ids, pending[-1]["meeting"][-1].as_py(), "right"))
            if pending
            else len(batch)
        )
        pending.append(batch.slice(0, split))
        if split < len(batch):
            yield pa.concat_batches(pending)
            pending = [batch.slice(split)]
    if pending:
        yield pa.concat_batches(pending)


def _hold_meetings(
    seats: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter | None,
    every_link: bool = False,
) -> DataFrame:
    """Repartition texts by the comparison group (`meeting`) assigned in `seats`, and return the links found."""
    rows = seats.join(texts.select("node", "text"), "node").select(
        "text", "meeting", "node", "label", "buckets"
    )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            group = _ComparisonGroup(batch, similarity, screen)
            yield from map(
                pa.RecordBatch.from_pydict,
                group.all_links() if every_link else group.spanning_links(),
            )

    schema = "high long, low long" + (", jaccard double" if every_link else "")
    return (
        rows.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(find_links, schema)
    )


def _assign_tiles(nodes: DataFrame, group_key: Column, tile_bytes: int) -> DataFrame:
    """Hash-partition the nodes of each `group_key` into as many tiles as their total weight requires."""
    sized_nodes = with_group_aggregates(
        nodes.withColumn("family", group_key), ["family"], "node", load=F.sum("weight")
    )
    salt = pmod(xxhash64("node"), ceil(col("load") / tile_bytes))
    return sized_nodes.withColumn("tile", xxhash64("family", salt)).drop(
        "family", "load"
    )


def _build_tiled_nodes(
    texts: DataFrame, memberships: DataFrame, tile_bytes: int
) -> DataFrame:
    """Return each bucketed node with its `buckets`, its `centre` (the smallest bucket leader) and its `tile`."""
    nodes = memberships.groupBy("node").agg(
        F.min("leader").alias("centre"), collect_set("bucket").alias("buckets")
    )
    weighted_nodes = nodes.join(texts.select("node", "weight"), "node")
    return materialize(
        _assign_tiles(weighted_nodes, col("centre"), tile_bytes), "tiles"
    )


def _find_unresolved_nodes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes in buckets that span multiple tiles and components, with their `label` and only those `buckets`."""
    labelled = nodes.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    memberships = labelled.select(
        "node", "label", "centre", "weight", "tile", explode("buckets").alias("bucket")
    )
    is_unresolved = (F.min("label") < F.max("label")) & (F.min("tile") < F.max("tile"))
    memberships = with_group_aggregates(
        memberships, ["bucket"], "node", col("is_open"), is_open=is_unresolved
    )
    return memberships.groupBy("node", "label", "centre", "weight").agg(
        collect_list("bucket").alias("buckets")
    )


def _retile(nodes: DataFrame, centres: DataFrame, tile_bytes: int) -> DataFrame:
    """Retile unresolved nodes. A large component gets dedicated tiles, with its label as `whole`; others get -1.

    The outliers of a loose cluster have many different centres, but those centres usually share a centre of
    their own. Tiling by that second-level centre keeps the cluster in few tiles.
    """
    sized_nodes = with_group_aggregates(nodes, ["label"], "node", bulk=F.sum("weight"))
    sized_nodes = sized_nodes.withColumn(
        "whole", when(col("bulk") > tile_bytes // 4, col("label")).otherwise(-1)
    )
    group_key = when(col("whole") >= 0, col("whole")).otherwise(
        -1 - coalesce("root", "centre")
    )
    return _assign_tiles(
        sized_nodes.join(centres.toDF("centre", "root"), "centre", "left"),
        group_key,
        tile_bytes,
    )


def _find_tile_pairs(nodes: DataFrame) -> DataFrame:
    """Return symmetric (`tile`, `partner`) pairs that share an unresolved bucket and are not entirely one component."""
    bucket_tiles = nodes.select(
        "tile", "whole", "bulk", explode("buckets").alias("bucket")
    )
    bucket_tiles = materialize(
        bucket_tiles.groupBy("bucket", "tile", "whole").agg(
            F.max("bulk").alias("bulk")
        ),
        "present",
    )
    largest = F.max(struct("bulk", "whole"))["whole"]
    # Exclude each bucket's largest component from the left side, so its tiles are never paired with each other.
    left_tiles = with_group_aggregates(
        bucket_tiles, ["bucket"], "tile", largest=largest
    ).where("whole < 0 OR whole != largest")
    pairs = (
        left_tiles.alias("a")
        .join(bucket_tiles.alias("b"), "bucket")
        .where("a.whole < 0 OR a.whole != b.whole")
    )
    distinct_pairs = (
        pairs.where("a.tile <= b.tile OR b.whole >= 0")
        .selectExpr("a.tile AS one", "b.tile AS other")
        .distinct()
    )
    return distinct_pairs.selectExpr(
        "stack(2, one, other, other, one) AS (tile, partner)"
    )


def _schedule_comparisons(nodes: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign each `tile` to the comparison groups (`meeting`) needed to cover all of its partners.

    Most tiles are nearly empty. Those with the same largest partner are coalesced into bins of about one full tile.
    A comparison group consists of two bins, so a full tile is shuffled once per bin, not once per small partner.
    """
    tile_pairs = materialize(_find_tile_pairs(nodes), "partners")
    tile_weights = nodes.groupBy("tile").agg(F.sum("weight").alias("weight"))
    weighted_pairs = tile_pairs.join(tile_weights.toDF("partner", "weight"), "partner")
    hubs = weighted_pairs.groupBy("tile").agg(
        F.max(struct("weight", "partner"))["partner"].alias("hub")
    )
    bins = _assign_tiles(
        hubs.join(tile_weights, "tile").withColumnRenamed("tile", "node"),
        col("hub"),
        tile_bytes,
    )
    bins = materialize(bins.select("node", "tile"), "parties")
    bin_pairs = tile_pairs.join(bins.toDF("tile", "own"), "tile").join(
        bins.toDF("partner", "other"), "partner"
    )
    return bin_pairs.selectExpr(
        "xxhash64(least(own, other), greatest(own, other)) AS meeting", "tile"
    ).distinct()


def cluster_texts(
    texts: DataFrame,
    memberships: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter | None = None,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return the `digest` and connected `component` of each text. `texts` is the output of `assign_node_ids`.

    `memberships` has one row per `node` and `bucket`, with the bucket's smallest node as its `leader`. Neither
    `tile_bytes` nor the `screen` prefilter, which must reject only dissimilar pairs, affects the result.
    """
    nodes = _build_tiled_nodes(texts, memberships, tile_bytes)
    assignments = nodes.select(
        col("tile").alias("meeting"), explode(array("node", "centre")).alias("node")
    ).distinct()
    assignments = assignments.join(
        nodes.select("node", col("node").alias("label"), "buckets"), "node"
    )
    components = connected_components(
        _hold_meetings(assignments, texts, similarity, screen)
    )

    unresolved = materialize(_find_unresolved_nodes(nodes, components), "open-nodes")
    if unresolved.count():
        unresolved = materialize(
            _retile(unresolved, nodes.select("node", "centre"), tile_bytes),
            "open-tiles",
        )
        candidate_texts = filter_possible_matches(
            texts, col("node"), unresolved.select("node")
        )
        links = _hold_meetings(
            _schedule_comparisons(unresolved, tile_bytes).join(unresolved, "tile"),
            candidate_texts,
            similarity,
            screen,
        )
        components = connected_components(components.union(links))
    clustered = texts.select("node", "digest").join(components, "node", "left")
    return clustered.select("digest", coalesce("component", "node").alias("component"))


def find_text_pairs(
    texts: DataFrame,
    memberships: DataFrame,
    similarity: SimilarityConfig,
    screen: CandidateFilter | None = None,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return every pair that `cluster_texts` would link, as nodes `high` and `low` with their `jaccard` similarity."""
    singleton_columns = {"label": col("node"), "whole": lit(-1), "bulk": lit(0)}
    nodes = _build_tiled_nodes(texts, memberships, tile_bytes).withColumns(
        singleton_columns
    )
    assignments = _schedule_comparisons(nodes, tile_bytes).join(nodes, "tile")
    return _hold_meetings(
        assignments, texts, similarity, screen, every_link=True
    ).distinct()
