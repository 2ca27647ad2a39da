"""Weighted source mixing for corpora in which a document may belong to multiple sources.

Documents with the same set of sources form a *pattern*. A minimum-cost flow allocates each pattern's words to the
source quotas, with a marginal cost that increases as the pattern is used. Each pattern's documents are then shuffled by
seed into a circular sequence, from which its sources are assigned consecutive word ranges.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from almoner.llm.documents import (
    DOC_KEY_COLUMNS,
    to_doc_id,
    select_keyed_documents,
    materialise_with_row_ids,
    join_document_rows,
    total,
    unpack_row,
    with_salt,
    split_words,
)
from almoner.operators.components import connected_components
from almoner.operators.joins import join_on
from almoner.operators.lookups import join_lookup
from almoner.operators.ordering import add_surrogate_key
from almoner.operators.windows import exclusive_running_total
from almoner.sources.scratch import materialize_as_parquet

# Number of times the per-word cost increases during one pass over a pattern.
_COST_STEPS_PER_PASS = 8


@dataclass(frozen=True)
class MixResult:
    """The result of ``mix_sources``.

    ``quotas`` has one row per ``source`` with its ``source_size`` and ``target``. ``takes`` has one row each time a
    document is sampled for a ``source``, with the zero-based ``first_word``, the number of ``words`` sampled and the
    document's ``size``.
    """

    sized: DataFrame
    quotas: DataFrame
    takes: DataFrame

    def by_document(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words sampled) and source for each input row and source."""
        memberships = self.sized.select(
            "row_no", "id", "size", F.explode("pattern").alias("source")
        )
        sampled = self.takes.groupBy("row_no", "source").agg(
            F.sum("words").alias("taken")
        )
        joined = join_on(
            join_lookup(memberships, self.quotas, ["source"]),
            sampled,
            ["row_no", "source"],
            "left",
        )
        metrics = [
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        ]
        return joined.select(to_doc_id().alias("doc_id"), *metrics, "source")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row each time a document is sampled.

        For a partially sampled document, ``text`` contains the sampled words joined by single spaces.
        """
        sampled = join_document_rows(
            docs, self.takes.select(*DOC_KEY_COLUMNS, "first_word", "words", "size")
        )
        word_slice = F.slice(
            split_words("row.text"),
            (F.col("first_word") + 1).cast("int"),
            F.col("words").cast("int"),
        )
        text = F.when(
            F.col("words") < F.col("size"), F.array_join(word_slice, " ")
        ).otherwise(F.col("row.text"))
        return unpack_row(sampled, docs.columns, text=text)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    share: float = 1.0,
    max_passes: int = 2,
    sources: str = "source",
    whole_documents: bool = True,
    seed: int = 0,
) -> MixResult:
    """Sample ``share`` times the word count of ``docs``, with sources contributing in proportion to their weights.

    ``sources`` names a column containing one source or an array of sources. ``weights`` is either a mapping by source
    name (unlisted sources get weight 0) or a sequence cycled over the sources in code point order, nulls last. No
    document is sampled more than ``max_passes`` times in total, so each target is capped at that multiple of its
    source's size and the excess is redistributed. Overlapping sources can still fall short of their targets. With
    ``whole_documents``, a document on a quota boundary is included if most of it fits. Without it, the document is
    split so that each source meets its target to the word.

    Null is treated as its own source, which also covers null and empty arrays. Null and empty texts have size 0 and
    are never sampled. Rows with null ids and duplicate rows are separate documents. The result is deterministic for a
    given input and seed.
    """
    keyed_docs = select_keyed_documents(docs, pattern=_source_pattern(docs, sources))
    size = F.size(split_words("text")).cast("bigint").alias("size")
    doc_sizes = materialise_with_row_ids(
        keyed_docs.select(*DOC_KEY_COLUMNS, "pattern", size)
    )
    patterns = materialize_as_parquet(
        doc_sizes.groupBy("pattern").agg(
            F.sum("size").alias("words"), F.count("*").alias("rows")
        )
    )

    source_sizes = (
        patterns.select(F.explode("pattern").alias("source"), "words")
        .groupBy("source")
        .sum("words")
    )
    weighted = _with_weights(source_sizes.toDF("source", "source_size"), weights)
    quotas = _with_targets(weighted, share * total(patterns, "words"), max_passes)
    source_ranges = _allocate_source_ranges(
        _compute_flows(patterns, quotas, max_passes)
    )
    docs_with_ranges = join_lookup(
        _with_word_offsets(doc_sizes, patterns, seed), source_ranges, ["pattern"]
    )
    return MixResult(
        doc_sizes,
        quotas,
        _select_samples(docs_with_ranges, max_passes, whole_documents),
    )


def min_cost_max_flow(
    supplies: Mapping[tuple, int], quotas: Mapping[Hashable, int], max_passes: int
) -> dict[tuple[tuple, Hashable], int]:
    """Compute the minimum-cost maximum flow from patterns (tuples of sources) to source quotas.

    Only pattern usage has a cost, so successive shortest paths reduces to raising each pattern's capacity one cost
    step at a time, cheapest first, and pushing flow along any augmenting path.
    """
    demand = dict(quotas)
    used = dict.fromkeys(supplies, 0)
    inflows: dict[Hashable, dict[tuple, int]] = defaultdict(lambda: defaultdict(int))
    for step in range(1, max_passes * _COST_STEPS_PER_PASS + 1):
        for pattern, supply in supplies.items():
            capacity = supply * step // _COST_STEPS_PER_PASS
            while used[pattern] < capacity and (
                path := _augmenting_path(pattern, inflows, demand, quotas)
            ):
                reverse_edges = [
                    (source, other) for (_, source), (other, _) in pairwise(path)
                ]
                end = path[-1][1]
                bottleneck = min(
                    capacity - used[pattern],
                    demand[end],
                    *(inflows[to][other] for to, other in reverse_edges),
                )
                for sender, source in path:
                    inflows[source][sender] += bottleneck
                for source, other in reverse_edges:
                    inflows[source][other] -= bottleneck
                used[pattern] += bottleneck
                demand[end] -= bottleneck
    return {
        (pattern, source): flow
        for source, flows in inflows.items()
        for pattern, flow in flows.items()
        if flow
    }


def _augmenting_path(
    start: tuple, inflows: Mapping, demand: Mapping, quotas: Mapping
) -> list[tuple]:
    """Find a path of (pattern, source) edges to a source with unmet demand, using breadth-first search.

    Each pattern after the first reroutes flow away from the previous edge's source.
    """
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, path = queue.popleft()
        if unfilled_sources := [source for source in pattern if demand[source]]:
            return [
                *path,
                (
                    pattern,
                    max(
                        unfilled_sources,
                        key=lambda source: demand[source] / quotas[source],
                    ),
                ),
            ]
        for source in pattern:
            if source not in visited:
                visited.add(source)
                extended_path = [*path, (pattern, source)]
                queue.extend(
                    (other, extended_path)
                    for other, flow in inflows[source].items()
                    if flow
                )
    return []


def _source_pattern(docs: DataFrame, sources: str) -> Column:
    if not isinstance(docs.schema[sources].dataType, ArrayType):
        return F.array(F.col(sources).cast("string"))
    names = F.array_sort(F.array_distinct(F.col(sources).cast("array<string>")))
    return F.when(F.array_size(names) > 0, names).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        return materialize_as_parquet(
            join_on(sources, weights_df, ["source"], "left").fillna(0, "weight")
        )
    numbered = add_surrogate_key(sources, [F.col("source").asc_nulls_last()], "no")
    weight = F.lit([float(value) for value in weights])[
        (F.col("no") - 1) % len(weights)
    ]
    return numbered.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until capped sources' excess is redistributed."""
    cap = F.col("source_size").cast("double") * max_passes
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            return sources.select(
                "source",
                "source_size",
                F.least(cap, F.col("weight") * level).alias("target"),
            )
        level = next_level


def _compute_flows(
    patterns: DataFrame, quotas: DataFrame, max_passes: int
) -> DataFrame:
    """Solve the flow problem independently for each connected component of sources that share documents."""
    edges = patterns.select("pattern", "words", F.explode("pattern").alias("source"))
    edges = edges.withColumn("node", F.xxhash64("source"))
    overlaps = edges.select(
        F.xxhash64(F.col("pattern")[0]).alias("source"), F.col("node").alias("target")
    )
    labelled = join_on(edges, quotas, ["source"]).join(
        connected_components(overlaps), "node", "left"
    )

    def solve_component(network: pa.Table) -> pa.Table:
        rows = network.to_pylist()
        supplies = {
            tuple(row["pattern"]): row["words"]
            for row in sorted(rows, key=lambda row: repr(row["pattern"]))
        }
        flows = min_cost_max_flow(
            supplies, {row["source"]: round(row["target"]) for row in rows}, max_passes
        )
        edge_flows = pa.array(
            [flows.get((tuple(row["pattern"]), row["source"]), 0) for row in rows],
            pa.int64(),
        )
        return network.select(["pattern", "words", "source"]).append_column(
            "flow", edge_flows
        )

    networks = labelled.withColumn(
        "component", F.coalesce("component", "node")
    ).groupBy("component")
    return networks.applyInArrow(
        solve_component,
        "pattern array<string>, words bigint, source string, flow bigint",
    )


def _allocate_source_ranges(flows: DataFrame) -> DataFrame:
    """Return each pattern's total word count (``circle``) and the word range allocated to each source (``arcs``)."""
    start = exclusive_running_total(
        "flow", Window.partitionBy("pattern").orderBy("source")
    )
    source_range = F.struct(
        "source", start.alias("arc_start"), (start + F.col("flow")).alias("arc_end")
    )
    by_pattern = flows.withColumn("arc", source_range).groupBy(
        "pattern", F.col("words").alias("circle")
    )
    return by_pattern.agg(F.collect_list("arc").alias("arcs"))


def _with_word_offsets(
    doc_sizes: DataFrame, patterns: DataFrame, seed: int
) -> DataFrame:
    """Add ``before``, each document's word offset within its pattern.

    For n documents, prefix sums are computed within sqrt(n) buckets and then across them, which limits each window
    partition to roughly sqrt(n) rows.
    """
    bucket_counts = patterns.select("pattern", F.ceil(F.sqrt("rows")).alias("slots"))
    salted = join_lookup(
        with_salt(doc_sizes, DOC_KEY_COLUMNS, seed), bucket_counts, ["pattern"]
    )
    bucketed = salted.withColumn("slot", F.pmod("draw", "slots"))
    totals = bucketed.groupBy("pattern", "slot").agg(F.sum("size").alias("words"))
    bucket_offset = exclusive_running_total(
        "words", Window.partitionBy("pattern").orderBy("slot")
    )
    joined = join_lookup(
        bucketed,
        totals.select("pattern", "slot", bucket_offset.alias("earlier")),
        ["pattern", "slot"],
    )
    local_offset = exclusive_running_total(
        "size",
        Window.partitionBy("pattern", "slot").orderBy(
            "draw", *DOC_KEY_COLUMNS, "row_no"
        ),
    )
    return joined.withColumn("before", F.col("earlier") + local_offset)


def _select_samples(
    docs_with_ranges: DataFrame, max_passes: int, whole_documents: bool
) -> DataFrame:
    candidates = docs_with_ranges.select("*", F.inline("arcs")).withColumn(
        "lap", F.explode(F.lit(list(range(max_passes))))
    )
    size = F.col("size")
    start = F.col("lap") * F.col("circle") + F.col("before")
    if whole_documents:
        midpoint = start + F.shiftright(size, 1)
        first_word = F.lit(0).cast("bigint")
        n_words = F.when(
            (F.col("arc_start") <= midpoint) & (midpoint < F.col("arc_end")), size
        )
    else:
        first_word = F.greatest(F.col("arc_start") - start, F.lit(0))
        n_words = F.least(F.col("arc_end") - start, size) - first_word
    samples = candidates.select(
        "row_no",
        *DOC_KEY_COLUMNS,
        "source",
        first_word.alias("first_word"),
        n_words.alias("words"),
        "size",
    )
    return samples.where(F.col("words") > 0)
