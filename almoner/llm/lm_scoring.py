"""Document likelihood scoring with a context-mixing byte model and a word unigram baseline."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.arrays import Ragged, Words, text_blocks
from almoner.llm.context_mixing import ORDERS, Events, Mixer, Tally, count_contexts
from almoner.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    to_doc_id,
    select_keyed_documents,
    partition_count,
    text_or_empty,
    total,
)
from almoner.llm.exchange import (
    KEYS_PER_SHARD,
    ShardRequests,
    query_shards,
    shard_count,
    with_corpus_counts,
)
from almoner.operators.lookups import salted_join
from almoner.session import session_settings
from almoner.sources.scratch import materialize_as_parquet

# Events are sharded by their context of this order, so counts for this and higher orders are local to a shard.
_SHARD_ORDER = 3
_SHORT_ORDERS = [order for order in ORDERS if order < _SHARD_ORDER]
_LONG_ORDERS = [order for order in ORDERS if order >= _SHARD_ORDER]
_HASH_FACTOR = 2_654_435_761
_HASH_PRIME = 4_294_967_291
# AdaGrad's first steps overshoot, so shards with fewer events than this train for multiple epochs.
_MIN_TRAINING_EVENTS = 8192
_BYTES_PER_DISTINCT_EVENT = 8
_BYTES_PER_DISTINCT_WORD = 24


@dataclass(frozen=True)
class ByteModel:
    """A byte-level language model: materialised ``events`` (``key``, ``occurrences``) and the ``mixer`` trained on them.

    Only ``short_counts`` is broadcast. It covers contexts of up to two bytes, so the alphabet bounds its size.
    """

    events: DataFrame
    short_counts: Broadcast
    mixer: Mixer


def train_byte_model(
    docs: DataFrame, events_per_shard: int = KEYS_PER_SHARD
) -> ByteModel:
    """Train a byte model on the ASCII-lowercased ``text`` column. With no input, every bit has probability 0.5.

    A single pass computes exact counts, with one row per distinct (context, byte) pair. A mixer is then trained
    online on each shard of that table, and the mixers' parameters are averaged.
    """
    events = _materialise(_count_events(docs.select(text_or_empty().alias("text"))))
    dropped_bits = 8 * (max(ORDERS) - max(_SHORT_ORDERS))
    by_short_key = events.groupBy(
        F.col("key").bitwiseAND(-1 << dropped_bits).alias("key")
    )
    short_events = by_short_key.agg(F.sum("occurrences").alias("occurrences")).toArrow()
    short_counts = docs.sparkSession.sparkContext.broadcast(
        count_contexts(*_event_arrays(short_events), _SHORT_ORDERS)
    )
    sharded_events = _with_shard(
        events, partition_count(events.count(), events_per_shard)
    )
    return ByteModel(events, short_counts, _train_mixer(sharded_events, short_counts))


def score_documents(
    docs: DataFrame, training: Column, model: ByteModel | None = None
) -> DataFrame:
    """Score each full, ASCII-lowercased text, using the rows that match ``training`` as the training set.

    - ``score``: the byte model's log10 probability of the text and its end-of-text marker, which ``bits_per_byte``
      counts as one byte. The model is fitted on the training set unless ``model`` is provided.
    - ``n_tokens``: the word count plus one end-of-text token; ``n_known``: how many of those occur in training;
      ``train_tokens``: the total number of training tokens, N.
    - ``base_score``: the sum of log10((c + 1) / (N + V + 1)) over the tokens, for training count c and vocabulary size V.
    - ``doc_id``, and ``held_out``, which is true where ``training`` is false or null.

    Null text is treated as empty, so only its end-of-text marker is scored. Duplicate rows are each counted and
    scored, and null ids stay null. Other columns are ignored.
    """
    keyed_docs = select_keyed_documents(docs, trains=F.coalesce(training, F.lit(False)))
    model = model or train_byte_model(keyed_docs.where("trains"))
    code_lengths = _materialise(
        _code_lengths(keyed_docs, model).dropDuplicates(DOC_KEY_COLUMNS)
    )
    word_stats = _materialise(_word_sums(keyed_docs))

    # Each of a word's c occurrences contributes 1 / c, so the shares sum to the vocabulary size.
    totals = word_stats.where("trains").agg(
        F.count("*"), F.sum("n_words"), F.sum(F.col("shares").cast("decimal(38,18)"))
    )
    train_docs, train_words, vocab_size = (
        round(value or 0) for value in totals.first()
    )
    train_tokens = train_words + train_docs
    distinct_tokens = vocab_size + min(train_docs, 1)
    n_tokens = F.col("n_words") + 1
    base_score = (
        F.col("log_counts")
        + math.log10(train_docs + 1)
        - n_tokens * math.log10(train_tokens + distinct_tokens + 1)
    )
    return salted_join(word_stats, code_lengths, DOC_KEY_COLUMNS, "inner").select(
        to_doc_id().alias("doc_id"),
        (~F.col("trains")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (F.col("known_words") + min(train_docs, 1)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def _materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table with shuffle cleanup enabled, so shuffle files do not accumulate across passes."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize_as_parquet(df)


def _code_lengths(keyed_docs: DataFrame, model: ByteModel) -> DataFrame:
    """Look up the bit cost of each block's distinct events in the shards, then sum the costs per document."""
    short_counts = model.short_counts
    mixer = model.mixer
    estimated_keys = (
        total(keyed_docs, F.octet_length("text")) // _BYTES_PER_DISTINCT_EVENT
        + model.events.count()
    )
    n_shards = shard_count(keyed_docs, estimated_keys, KEYS_PER_SHARD)

    def route_events(texts: pa.Array) -> tuple[Events, np.ndarray, np.ndarray]:
        events = Events.of(texts)
        shard_ids = _shard_id(events.keys.astype(np.int64), n_shards)
        return events, shard_ids, np.lexsort([events.keys, shard_ids])

    def build_requests(block: pa.RecordBatch) -> ShardRequests:
        events, shard_ids, order = route_events(block["text"])
        # The texts are smaller than their event positions, so recompute the positions when the responses arrive.
        state = {name: pa.concat_arrays([block[name]]) for name in block.schema.names}
        return ShardRequests(
            shard_ids[order], [events.keys[order].astype(np.int64)], state
        )

    def compute_event_bits(keys: pa.Array, shard: pa.Table) -> np.ndarray:
        encoded = keys.dictionary_encode()
        return mixer.event_bits(
            _shard_counts(short_counts, shard), encoded.dictionary.to_numpy()
        )[encoded.indices.to_numpy()]

    def sum_document_bits(
        state: dict[str, pa.Array], responses: pa.ChunkedArray
    ) -> pa.Table:
        events, _, order = route_events(state.pop("text"))
        costs = np.empty(len(order), np.float32)
        costs[order] = responses.to_numpy()
        bits = events.text_sums(costs)
        return pa.table(
            state | {"bits": bits, "bits_per_byte": bits / events.places.lengths}
        )

    schema = f"{DOC_KEY_SCHEMA}, bits double, bits_per_byte double"
    texts = keyed_docs.select(*DOC_KEY_COLUMNS, "text")
    sharded_events = _with_shard(model.events, n_shards)
    return query_shards(
        texts,
        build_requests,
        [pa.int64()],
        compute_event_bits,
        pa.float32(),
        sum_document_bits,
        schema,
        stored=sharded_events,
    )


def _word_sums(keyed_docs: DataFrame) -> DataFrame:
    def hash_words(texts: pa.Array) -> Ragged:
        words = Words.of(texts, lower=True)
        return Ragged(words.hashes(), words.offsets)

    def aggregate_counts(documents: pa.Table, counts: Ragged) -> pa.Table:
        sums = {
            "n_words": counts.lengths,
            "known_words": counts.holding(counts.values > 0).sums(),
            "log_counts": counts.holding(np.log10(counts.values + 1)).sums(np.float64),
            "shares": counts.holding(1 / np.maximum(counts.values, 1)).sums(np.float64),
        }
        return pa.table(
            dict(zip(documents.column_names, documents.columns, strict=True)) | sums
        )

    schema = f"{DOC_KEY_SCHEMA}, trains boolean, n_words bigint, known_words bigint, log_counts double, shares double"
    estimated_keys = (
        total(keyed_docs, F.octet_length("text")) // _BYTES_PER_DISTINCT_WORD
    )
    return with_corpus_counts(
        keyed_docs,
        hash_words,
        estimated_keys,
        aggregate_counts,
        schema,
        counted="trains",
    )


def _count_events(texts: DataFrame) -> DataFrame:
    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            events = Events.of(block["text"])
            yield pa.record_batch(
                {"key": events.keys.astype(np.int64), "occurrences": events.occurrences}
            )

    partial_counts = texts.mapInArrow(count_per_block, "key bigint, occurrences bigint")
    return partial_counts.groupBy("key").agg(F.sum("occurrences").alias("occurrences"))


def _shard_id(keys: np.ndarray | Column, n_shards: int) -> np.ndarray | Column:
    """Hash each event's context to a shard id, with identical results in NumPy and Spark."""
    shift = 8 * (max(ORDERS) - _SHARD_ORDER)
    shifted_keys = (
        F.shiftright(keys, shift) if isinstance(keys, Column) else keys >> shift
    )
    return (
        shifted_keys % (1 << 8 * _SHARD_ORDER) * _HASH_FACTOR % _HASH_PRIME % n_shards
    )


def _with_shard(events: DataFrame, n_shards: int) -> DataFrame:
    return events.withColumn("shard", _shard_id(F.col("key"), n_shards))


def _event_arrays(events: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return events["key"].to_numpy().astype(np.uint64), events["occurrences"].to_numpy()


def _shard_counts(short_counts: Broadcast, shard: pa.Table) -> list[Tally]:
    return short_counts.value + count_contexts(*_event_arrays(shard), _LONG_ORDERS)


def _train_mixer(sharded_events: DataFrame, short_counts: Broadcast) -> Mixer:
    initial_params = Mixer.untrained().to_vector()

    def train_shard(shard: pa.Table) -> pa.Table:
        mixer = Mixer.from_vector(initial_params)
        squared_gradients = Mixer.from_vector(0 * initial_params)
        keys, occurrences = _event_arrays(shard)
        counts = _shard_counts(short_counts, shard)
        for _ in range(partition_count(_MIN_TRAINING_EVENTS, len(keys))):
            mixer.learn(counts, keys, occurrences, squared_gradients)
        return pa.table(
            {"seen": [occurrences.sum()], "parameters": [mixer.to_vector()]}
        )

    shard_params = sharded_events.groupBy("shard").applyInArrow(
        train_shard, "seen bigint, parameters array<float>"
    )
    # Sum as decimals so the result does not depend on task completion order.
    mean = F.sum(
        (F.col("col").cast("double") * F.col("seen")).cast("decimal(28,8)")
    ) / F.sum("seen")
    means = (
        shard_params.select("seen", F.posexplode("parameters"))
        .groupBy("pos")
        .agg(mean.cast("double").alias("mean"))
    )
    means_table = means.toArrow()
    averaged_params = initial_params.copy()
    averaged_params[means_table["pos"].to_numpy()] = means_table["mean"].to_numpy()
    return Mixer.from_vector(averaged_params)
