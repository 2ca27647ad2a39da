"""Exact self-join of documents on the Jaccard similarity of their word shingles, using grouped prefix filtering.

With shingles ordered by ascending frequency, two sets can only be similar if their short prefixes overlap. Sets with
the same size and prefix are filtered as one group, and the members of the candidate group pairs are then verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012). A shingle unique to one set cannot produce a match
and is dropped from the prefix, so most documents have an empty prefix and are pruned immediately.

Groups with overlapping prefixes tend to get the same pivot set (``home``), and each pivot's sets are partitioned into
*cells* of bounded size. Each task (a *tile*) joins one cell with itself, or two cells that share a prefix shingle.
Candidate pairs are never materialised as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.arrays import Ragged, Words, ngram_hashes, text_blocks
from almoner.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    to_doc_id,
    select_keyed_documents,
    total,
)
from almoner.llm.exchange import with_corpus_counts
from almoner.operators.aggregates import group_aggregate
from almoner.operators.components import connected_components
from almoner.operators.lookups import join_lookup, join_with_bloom_filter, salted_join
from almoner.sources.scratch import materialize_as_parquet

SHINGLES_PER_CELL = 250_000

_BYTES_PER_WORD = 6
# Minimum weight of a set when sizing cells, which bounds the pairs per cell even for very short texts.
_MIN_SHINGLES_PER_SET = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words yields a single
    shingle of all its words. Null or blank text has no shingles and never matches.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(1_000_000)
        )

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.of(texts, lower=True)
        counts, pad_width = words.counts, self.width - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
        starts = words.offsets[:-1] + pad_width * np.arange(len(counts))
        positions = Ragged.ranges(
            starts, np.maximum(counts - pad_width, np.minimum(counts, 1))
        )
        return positions.holding(
            ngram_hashes(padded, self.width)[positions.values]
        ).distinct()

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the prefix length that guarantees an overlap with every similar set."""
        return np.minimum(
            sizes
            + (-sizes * self.threshold.numerator) // self.threshold.denominator
            + 1,
            sizes,
        )

    def is_enough(
        self, overlaps: np.ndarray | Column, summed_sizes: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether two sets with the given overlap and summed size meet the similarity threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps * (numerator + denominator) >= summed_sizes * numerator


class JaccardJoin:
    """Jaccard similarity self-join of a document table.

    Documents with identical shingle sets are first deduplicated into one ``node``. Null ids and duplicate rows get no
    special handling, so identical rows match if they contain words. Only ``doc_id`` and ``text`` are read.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        cell_shingles: int = SHINGLES_PER_CELL,
    ):
        self._similarity = similarity
        keyed_docs = select_keyed_documents(docs)
        self._members = materialize_as_parquet(_ranked_shingles(keyed_docs, similarity))
        self._nodes = materialize_as_parquet(_distinct_sets(self._members))
        self._sets = materialize_as_parquet(
            _sets_with_prefixes(keyed_docs, self._nodes, similarity)
        )
        self._cells = materialize_as_parquet(_cells(self._sets, cell_shingles))

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum id)."""
        component_stats = group_aggregate(
            self._connected, ["component"], smallest=F.min("id"), rows=F.sum("copies")
        )
        duplicates = join_lookup(
            self._connected, component_stats.where(F.col("rows") > 1), ["component"]
        )
        members = self._members.select("id", "size", "digest")
        return join_lookup(
            members, duplicates.select("digest", "smallest"), ["digest"], "left"
        ).select(
            to_doc_id().alias("doc_id"),
            F.col("size").alias("n_shingles"),
            to_doc_id(F.coalesce("smallest", "id")).alias("component_id"),
        )

    def representatives(self) -> DataFrame:
        """Return the ``id`` and ``version`` of the document with the minimum key in each component."""
        min_keys = (
            self._connected.groupBy("component")
            .agg(F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"))
            .select("first.*")
        )
        return min_keys.union(
            self._members.where(F.isnull("digest")).select(*DOC_KEY_COLUMNS).distinct()
        )

    def membership(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``: the minimum id with the same shingles, or null if it has none."""
        sets = self._nodes.select("digest", to_doc_id().alias("set_id"))
        return join_lookup(self._members, sets, ["digest"], "left").select(
            to_doc_id().alias("doc_id"), "set_id"
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets as ``set_id``, ``other_set_id`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` avoids enumerating the pairs.
        """
        singletons = self._cells.withColumn("component", F.col("node"))
        tiles = _intra_cell_tiles(self._cells).unionByName(
            _cross_cell_tiles(singletons, self._sets, self._similarity)
        )
        edges = self._links(tiles, spanning=False)
        for endpoint in ("source", "target"):
            edges = edges.join(
                self._nodes.select(
                    F.col("node").alias(endpoint), F.col("id").alias(f"{endpoint}_id")
                ),
                endpoint,
            )
        min_id = F.least("source_id", "target_id")
        max_id = F.greatest("source_id", "target_id")
        return edges.select(
            to_doc_id(min_id).alias("set_id"),
            to_doc_id(max_id).alias("other_set_id"),
            "similarity",
        )

    @cached_property
    def _connected(self) -> DataFrame:
        """Nodes labelled with their ``component``. Sets already known to be connected are not compared.

        Each cell is first joined with itself and its pivot set. This connects a near-duplicate cluster of any size in
        linear time, and only components that remain disconnected are compared across cells.
        """
        pivots = self._cells.select("cell", F.col("home").alias("node"))
        cells_with_pivots = self._cells.select("cell", "node").union(pivots).distinct()
        intra_cell_edges = materialize_as_parquet(
            self._links(_intra_cell_tiles(cells_with_pivots), spanning=True)
        )
        labelled = materialize_as_parquet(
            _with_component(self._cells, intra_cell_edges)
        )
        cross_cell_edges = self._links(
            _cross_cell_tiles(labelled, self._sets, self._similarity), spanning=True
        )
        return _with_component(
            self._nodes.drop("places"), intra_cell_edges.union(cross_cell_edges)
        )

    def _links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        similarity = self._similarity

        def find_edges(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, similarity, spanning)

        tiles_with_sets = tiles.join(self._sets, "node")
        return tiles_with_sets.groupBy("tile").applyInArrow(
            find_edges, "source bigint, target bigint, similarity double"
        )


def _ranked_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's set ``size`` and ``digest``, and the prefix shingles shared with other rows (``rarest``)."""

    def summarize_sets(_: pa.Array, sets: Ragged) -> dict[str, pa.Array]:
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ]
        return {
            "size": pa.array(sets.lengths),
            "digest": pa.array(digests, pa.binary()),
        }

    def append_rarest_shingles(documents: pa.Table, counts: Ragged) -> pa.Table:
        lengths = similarity.prefix_length(counts.lengths)
        # Counts arrive in hash order, so a stable sort breaks ties consistently across documents.
        positions = [
            np.argsort(freqs, kind="stable")[:length]
            for freqs, length in zip(counts, lengths, strict=True)
        ]
        prefixes = Ragged.ranges(counts.offsets[:-1], lengths).holding(
            np.concatenate(positions)
        )
        doc_freqs = counts.values[counts.offsets[prefixes.owners] + prefixes.values]
        shared = prefixes.where(doc_freqs > 1)
        entries = pa.StructArray.from_arrays(
            [shared.values.astype(np.int32), doc_freqs[doc_freqs > 1]],
            ["place", "rows"],
        )
        return documents.append_column("rarest", shared.holding(entries).to_arrow())

    schema = f"{DOC_KEY_SCHEMA}, size bigint, digest binary, rarest array<struct<place: int, rows: bigint>>"
    estimated_count = total(docs, F.octet_length("text")) // _BYTES_PER_WORD
    return with_corpus_counts(
        docs,
        similarity.shingles,
        estimated_count,
        append_rarest_shingles,
        schema,
        summarize_sets,
        key_type=np.int32,
    )


def _distinct_sets(members: DataFrame) -> DataFrame:
    """Deduplicate to one ``node`` per shingle set, keeping its first document.

    ``places`` holds the positions of the prefix shingles that also occur in other sets.
    """
    first_doc = F.min(F.struct(*DOC_KEY_COLUMNS, "rarest")).alias("first")
    sets = (
        members.where(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    positions = F.filter(
        "first.rarest", lambda shingle: shingle["rows"] > F.col("copies")
    )["place"].alias("places")
    node_id = F.monotonically_increasing_id().alias("node")
    return sets.select(
        "digest", "first.id", "first.version", "copies", positions, node_id
    )


def _sets_with_prefixes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``shingles``, ``prefix`` and ``group`` of each node with a non-empty prefix.

    ``reach`` is the number of shingles from the first prefix shingle onwards. It is used by the position filter: the
    overlap of two sets cannot exceed the shingles remaining in either, counting from their first common shingle.
    """

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = similarity.shingles(block["text"])
            positions = Ragged.from_arrow(block["places"])
            hashes = sets.values.view(np.int64)
            prefixes = positions.holding(
                hashes[sets.offsets[positions.owners] + positions.values]
            )
            max_overlap = (
                sets.lengths
                - similarity.prefix_length(sets.lengths)
                + positions.lengths
            )
            columns = [
                block["node"],
                sets.lengths,
                max_overlap,
                prefixes.to_arrow(),
                sets.holding(hashes).to_arrow(),
            ]
            yield pa.record_batch(
                columns, ["node", "size", "reach", "prefix", "shingles"]
            )

    candidate_nodes = nodes.where(F.size("places") > 0).select(
        *DOC_KEY_COLUMNS, "node", "places"
    )
    texts = join_with_bloom_filter(
        docs, candidate_nodes, DOC_KEY_COLUMNS
    ).dropDuplicates(["node"])
    schema = "node bigint, size bigint, reach bigint, prefix array<bigint>, shingles array<bigint>"
    return texts.mapInArrow(compute_prefixes, schema).withColumn(
        "group", F.xxhash64("size", "prefix")
    )


def _cells(sets: DataFrame, cell_shingles: int) -> DataFrame:
    """Assign each node a ``cell`` and a pivot set (``home``).

    Among the sets that share a prefix shingle with the node, the pivot has the lowest fraction of unique shingles.
    """
    group_weight = F.sum(F.greatest("size", F.lit(_MIN_SHINGLES_PER_SET)))
    groups = group_aggregate(
        sets,
        ["group", "size", "reach", "prefix"],
        node=F.min("node"),
        shingles=group_weight,
    )
    rank = F.struct(
        (1 - F.col("reach") / F.col("size")).alias("own_share"), "node"
    ).alias("rank")
    postings = groups.select(
        "group", "shingles", rank, F.explode("prefix").alias("shingle")
    )
    shingle_pivots = postings.groupBy("shingle").agg(F.min("rank").alias("leader"))
    pivot_candidates = salted_join(
        postings, shingle_pivots, ["shingle"], "inner"
    ).groupBy("group", "shingles")
    pivots = materialize_as_parquet(
        pivot_candidates.agg(F.min("leader")["node"].alias("home"))
    )

    cell_counts = pivots.groupBy("home").agg(
        F.ceil(F.sum("shingles") / cell_shingles).alias("slices")
    )
    assignments = join_lookup(
        sets.select("node", "group"),
        join_lookup(pivots, cell_counts, ["home"]),
        ["group"],
    )
    return assignments.select(
        "node",
        "home",
        F.xxhash64("home", F.pmod(F.xxhash64("node"), "slices")).alias("cell"),
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(
        connected_components(edges.select("source", "target")), "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _intra_cell_tiles(cells: DataFrame) -> DataFrame:
    """Build one tile per cell, in which any two nodes can be compared."""
    return cells.selectExpr("cell AS tile", "node", "node AS side", "node AS component")


def _cross_cell_tiles(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles for components in two cells that share a prefix shingle and pass the size and position filters.

    A shingle's main component is the one that has it in the most cells. Of any two components the shingle can connect,
    at least one is a minority component (``stray``). Cells are therefore paired only through minority components, and
    an already connected cluster produces no tiles.
    """

    def aggregate_bounds(df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
        return group_aggregate(
            df,
            ["shingle", "cell", *keys],
            left=F.max("left"),
            size=F.min("size"),
            **extra_aggs,
        )

    def can_match(a: str, b: str) -> Column:
        return similarity.is_enough(
            F.least(f"{a}.left", f"{b}.left"), F.col(f"{a}.size") + F.col(f"{b}.size")
        )

    postings = cells.join(sets.drop("shingles"), "node").select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    )
    bounds = materialize_as_parquet(
        aggregate_bounds(
            postings.withColumn("left", F.col("reach") - F.col("place")), "component"
        )
    )
    cell_counts = bounds.groupBy("shingle", "component").count()
    most_common = F.max(F.struct("count", "component"))
    main_components = group_aggregate(
        cell_counts, ["shingle"], main=most_common["component"], apart=F.count("*")
    ).where("apart > 1")
    flagged = salted_join(bounds, main_components, ["shingle"], "inner").withColumn(
        "stray", F.col("component") != F.col("main")
    )

    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    cell_bounds = aggregate_bounds(flagged, "stray", sole=sole_component).select(
        "shingle", F.struct("cell", "stray", "left", "size", "sole")
    )
    cell_pairs = (
        cell_bounds.toDF("shingle", "a")
        .where("a.stray")
        .join(cell_bounds.toDF("shingle", "b"), "shingle")
    )
    candidate_pairs = cell_pairs.where(
        "a.cell <> b.cell AND (a.sole = b.sole) IS NOT TRUE"
    ).where(can_match("a", "b"))
    endpoints = F.stack(
        F.lit(2), "a.cell", "a.stray", "b", "b.cell", "b.stray", "a"
    ).alias("cell", "stray", "other")
    symmetric_pairs = candidate_pairs.select("shingle", endpoints)

    candidate_components = (
        flagged.alias("own")
        .join(symmetric_pairs, ["shingle", "cell", "stray"])
        .where(can_match("own", "other"))
    )
    tile = F.xxhash64(
        F.least("cell", "other.cell"), F.greatest("cell", "other.cell")
    ).alias("tile")
    members = (
        candidate_components.select(tile, "cell", "component")
        .distinct()
        .join(cells, ["cell", "component"])
    )
    return members.select("tile", "node", F.col("cell").alias("side"), "component")


def _join_tile(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Return edges between similar sets that differ in both ``side`` and ``component``.

    If ``spanning``, components are merged as edges are found, so only a spanning forest is returned.
    """
    nodes, sizes, sides, labels = (
        tile[name].to_numpy().copy() for name in ("node", "size", "side", "component")
    )
    shingles = Ragged.from_arrow(tile["shingles"])
    encoded = pa.array(shingles.values).dictionary_encode()
    codes = shingles.holding(encoded.indices.to_numpy())
    probe_mask = np.zeros(len(encoded.dictionary), bool)

    edges = [(nodes[:0], nodes[:0], np.empty(0))]
    for row, candidates in _iter_candidates(tile, similarity):
        candidates = candidates[
            (labels[candidates] != labels[row]) & (sides[candidates] != sides[row])
        ]
        if len(candidates) == 0:
            continue
        candidate_codes = codes.take(candidates)
        probe_mask[codes[row]] = True
        overlaps = candidate_codes.holding(probe_mask[candidate_codes.values]).sums()
        probe_mask[codes[row]] = False
        summed_sizes = sizes[candidates] + sizes[row]
        matches = np.flatnonzero(similarity.is_enough(overlaps, summed_sizes))
        if spanning:
            matched_labels, first_idx = np.unique(
                labels[candidates[matches]], return_index=True
            )
            matches = matches[first_idx]
            labels[np.isin(labels, matched_labels)] = labels[row]
        scores = (overlaps / (summed_sizes - overlaps))[matches]
        edges.append(
            (np.full(len(matches), nodes[row]), nodes[candidates[matches]], scores)
        )
        if (labels == labels[row]).all():
            break
    return pa.table(
        [np.concatenate(column) for column in zip(*edges, strict=True)],
        ["source", "target", "similarity"],
    )


def _iter_candidates(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row with its candidates: later rows, in group order, that pass the prefix, size and position filters."""
    _, first_rows, row_groups = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    members = Ragged.places_by_code(row_groups)
    prefixes = Ragged.from_arrow(tile["prefix"]).take(first_rows)
    entry_groups = prefixes.owners
    size, max_overlap = (
        tile[name].to_numpy()[first_rows][entry_groups] for name in ("size", "reach")
    )
    remaining = max_overlap - (
        np.arange(len(entry_groups)) - prefixes.offsets[entry_groups]
    )
    shingle_ids = np.unique(prefixes.values, return_inverse=True)[1]
    postings = Ragged.places_by_code(shingle_ids)

    for group_idx, entries in enumerate(prefixes.holding(np.arange(len(entry_groups)))):
        hits = postings.take(shingle_ids[entries])
        probe, other = entries[hits.owners], hits.values
        can_match = similarity.is_enough(
            np.minimum(remaining[probe], remaining[other]), size[probe] + size[other]
        )
        candidates = members.take(
            group_idx
            + np.flatnonzero(np.bincount(entry_groups[other[can_match]])[group_idx:])
        ).values
        for row in members[group_idx]:
            yield row, candidates[
                (row_groups[candidates] > group_idx) | (candidates > row)
            ]
