import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from almoner.llm.exact_dedup import Batch, Snapshot, deduplicate
from almoner.llm.fuse_filter import FuseFilter
from tests.llm.corpus import row_multiset, documents, edge_case_rows, rank, sha256


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 11_500, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(
            2**64, size=size + 100_000, dtype=np.uint64
        ),
        [size],
    )
    fuse_filter = FuseFilter.of(np.concatenate([keys, keys[:5]]))
    assert fuse_filter.may_hold(keys).all()
    assert fuse_filter.may_hold(absent_keys).mean() < 0.006
    assert size < 100_000 or fuse_filter.slots.nbytes < 1.2 * size


@pytest.mark.parametrize("batches", [1, 3])
def test_deduplicate_matches_group_by_text_for_any_batch_count(spark, batches):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a", "A", " ", "\t\n", " "], k=rng.randrange(4)))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: rank(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    expected = [
        (doc_id, ids[0], len(ids), i == 0, sha256(text))
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]
    result = deduplicate(documents(spark, rows), batches)
    assert row_multiset(
        result, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == Counter(expected)


@pytest.fixture(scope="module")
def sealed(spark, tmp_path_factory):
    snapshot_dir = str(tmp_path_factory.mktemp("snapshot"))
    Batch(documents(spark, [(100 + i, f"text {i}") for i in range(40)])).seal(
        snapshot_dir, digests_per_bucket=7
    )
    return snapshot_dir


def test_snapshot_filters_match_all_stored_digests_with_few_false_positives(
    spark, sealed
):
    digests = spark.range(5000).select(
        F.unhex(F.sha2(F.concat(F.lit("text "), "id"), 256)).alias("digest")
    )
    snapshot = Snapshot.read(spark, sealed)
    candidates = set(row_multiset(snapshot.screen(digests), "digest"))
    assert (
        set(row_multiset(snapshot.texts, "digest")) <= candidates
        and 40 <= len(candidates) < 85
    )


def test_snapshot_documents_take_precedence_and_hash_collisions_are_not_duplicates(
    shuffling, sealed
):
    snapshot = Snapshot.read(shuffling, sealed)
    # Simulate a hash collision by storing a different text under the same digest.
    colliding_snapshot = replace(
        snapshot, texts=snapshot.texts.replace("text 2", "forged", "text")
    )
    rows = [(1, "text\t1"), (2, "text 2"), (3, "new"), (4, "new"), (5, "text 1")]
    batch = Batch(documents(shuffling, rows), [colliding_snapshot])
    expected = {
        (1, 101, False),
        (2, 2, True),
        (3, 3, True),
        (4, 3, False),
        (5, 101, False),
    }
    assert set(row_multiset(batch.decisions(), "doc_id", "keep_id", "kept")) == expected


def test_overwriting_a_snapshot_or_reading_an_incomplete_one_raises(
    spark, sealed, tmp_path
):
    with pytest.raises(AnalysisException, match="already exists"):
        Batch(documents(spark, [(1, "other")])).seal(sealed)
    with pytest.raises(FileNotFoundError):
        Snapshot.read(spark, str(tmp_path))
