from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text

EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [9003, 9005, 9005, 9005, None, None],
    "exact_dedup": [-7, 9000, 9002, 9003, 9004, 9005, 9005, None],
    "jaccard_join": [-7, 9000, 9001, 9002, 9003, 9004, 9005, 9005, None],
}


def test_pipeline_applies_every_stage(spark, tmp_path):
    rows = [
        *[(i, f"{random_text(i, 200)}\nshare this page", "en", "a") for i in range(12)],
        *[(i, random_text(i, 200), "en", "b") for i in range(12, 24)],
        (30, "too short", "en", "b"),
        (31, random_text(12, 200).replace(" ", "  "), "en", "b"),
        (32, random_text(13, 200) + " and more", "en", "b"),
        (33, None, None, None),
    ]
    docs = documents(spark, rows)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    *upstream_outputs, mixed = (
        spark.read.parquet(f"{tmp_path}/out/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_output, duplicate_ids in zip(
        upstream_outputs, ([31, 32], [32], []), strict=True
    ):
        assert stage_output.dtypes == docs.dtypes
        assert sorted(row.doc_id for row in stage_output.collect()) == [
            *range(24),
            *duplicate_ids,
        ]
    sampled_ids = [*range(12), *range(24)]
    assert row_multiset(mixed, "doc_id", "text", "n_chars") == Counter(
        (i, random_text(i, 200), len(random_text(i, 200))) for i in sampled_ids
    )
    assert row_multiset(packed, "doc_id", "start") == Counter(
        (i, 0) for i in sampled_ids
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    docs = documents(spark, edge_case_rows())
    result = stage(spark, docs, "unused")
    id_counts = Counter(row.doc_id for row in result.collect())
    assert name == "packing" or result.dtypes == docs.dtypes
    if name in EXPECTED_EDGE_CASE_IDS:
        assert id_counts == Counter(EXPECTED_EDGE_CASE_IDS[name])
    else:
        assert id_counts[9005] == (6 if name == "source_mixing" else 3)


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
