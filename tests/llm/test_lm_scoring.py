import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.llm.arrays import Ragged
from almoner.llm.context_mixing import ORDERS, Events, Mixer, count_contexts
from almoner.llm.lm_scoring import score_documents, train_byte_model
from tests.llm.corpus import documents, edge_case_rows, random_text, rank, words

TEXTS = [random_text(seed, 300, 400) for seed in range(120)]


def counted(texts):
    events = Events.of(pa.array(texts))
    return count_contexts(events.keys, events.occurrences)


def train_mixer(counts, texts):
    mixer = Mixer.untrained()
    squared_gradients = Mixer.from_vector(0 * mixer.to_vector())
    for start in range(0, len(texts), 5):
        events = Events.of(pa.array(texts[start : start + 5]))
        mixer.learn(counts, events.keys, events.occurrences, squared_gradients)
    return mixer


def test_next_byte_probabilities_sum_to_one():
    counts = counted(TEXTS)
    context = int.from_bytes(TEXTS[0].encode()[: max(ORDERS)], "little")
    keys = np.arange(256, dtype=np.uint64) << 8 * max(ORDERS) | np.uint64(context)
    bits = train_mixer(counts, TEXTS).text_bits(
        counts, Events(keys, Ragged(np.arange(256), np.arange(257)))
    )
    assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-4)


def test_online_learning_reduces_held_out_cross_entropy():
    counts = counted(TEXTS[:100])
    held_out = Events.of(pa.array(TEXTS[100:]))
    baseline_bits = Mixer.untrained().text_bits(counts, held_out).sum()
    assert (
        train_mixer(counts, TEXTS[:100]).text_bits(counts, held_out).sum()
        < baseline_bits
    )


def test_distributed_event_counts_match_local_counts(spark):
    model = train_byte_model(documents(spark, list(enumerate(TEXTS))))
    events = Events.of(pa.array(TEXTS))
    assert sorted(model.events.collect()) == sorted(
        zip(events.keys.tolist(), events.occurrences.tolist())
    )


def test_distinct_contexts_do_not_share_counts(spark):
    def iter_bit_contexts(text):
        data = b"\xff" * max(ORDERS) + text.encode() + b"\xff"
        for end in range(max(ORDERS), len(data)):
            bits = f"{data[end]:08b}"
            for bit_index in range(8):
                yield [
                    (data[end - order : end], bits[:bit_index]) for order in ORDERS
                ], bits[bit_index]

    # Use synthetic random text so that nearly every long context is unique.
    texts = [
        "".join(random.Random(seed).choices("abcdefghijklmnopqrstuvwxyz é字", k=800))
        for seed in range(12)
    ]
    counts = Counter(
        (context, bit)
        for text in texts[:9]
        for contexts, bit in iter_bit_contexts(text)
        for context in contexts
    )
    mixer = Mixer.untrained()

    def log_loss(contexts, bit):
        logits = [
            math.log((counts[context, "1"] + 0.1) / (counts[context, "0"] + 0.1))
            for context in contexts
        ]
        mixed_logit = np.dot(mixer.weights[:, 0], logits)
        return math.log2(1 + math.exp(-mixed_logit if bit == "1" else mixed_logit))

    docs = documents(spark, list(enumerate(texts)))
    is_training = F.col("doc_id") < 9
    model = replace(train_byte_model(docs.where(is_training)), mixer=mixer)
    actual = dict(
        score_documents(docs, is_training, model).select("doc_id", "score").collect()
    )
    expected = {
        i: -math.log10(2) * sum(log_loss(*step) for step in iter_bit_contexts(text))
        for i, text in enumerate(texts)
    }
    assert actual == pytest.approx(expected, rel=1e-5)


def test_sharded_mixer_training_reduces_held_out_cross_entropy(spark):
    model = train_byte_model(
        documents(spark, list(enumerate(TEXTS[:100]))), events_per_shard=1000
    )
    counts = counted(TEXTS[:100])
    held_out = Events.of(pa.array(TEXTS[100:]))
    assert model.events.count() > 2000
    assert (
        model.mixer.text_bits(counts, held_out).sum()
        < Mixer.untrained().text_bits(counts, held_out).sum()
    )


def test_unigram_scores_match_reference_and_noise_costs_more_bits_than_prose(spark):
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=1500))
    rows = [*enumerate(TEXTS), (700, noise), (707, TEXTS[7].upper()), *edge_case_rows()]
    result = score_documents(documents(spark, rows), F.col("doc_id") % 7 != 0).collect()

    token_lists = [[*words(row[1], lower=True), None] for row in rows]
    training_mask = [row[0] is not None and row[0] % 7 != 0 for row in rows]
    counts = Counter(
        token
        for tokens, is_training in zip(token_lists, training_mask)
        if is_training
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            rank(row[0]),
            not is_training,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for row, tokens, is_training in zip(rows, token_lists, training_mask)
    ]
    for actual_row, expected_row in zip(
        sorted((rank(row[0]), *row[1:6]) for row in result),
        sorted(expected),
        strict=True,
    ):
        assert actual_row == pytest.approx(expected_row, rel=1e-10)

    by_id = {row.doc_id: row for row in result}
    assert by_id[7].bits_per_byte < 2.5 < 6 < by_id[700].bits_per_byte
    assert by_id[707].score == pytest.approx(by_id[7].score)
    assert by_id[7].score == pytest.approx(
        -by_id[7].bits_per_byte * (len(TEXTS[7]) + 1) * math.log10(2)
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    [row] = score_documents(documents(spark, [(1, "a b")]), F.lit(False)).collect()
    assert tuple(row)[:6] == (1, True, 3, 0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)
