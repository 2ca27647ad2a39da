"""Test the queries against the sample documents, an empty table and an all-null table."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from almoner.llm import queries
from tests.comparing import assert_same_rows, run_reference_query
from tests.llm.corpus import COLUMNS, documents, sha256

LEADING_COLUMNS = {
    queries.jaccard_join: "n_shingles bigint, component_id bigint",
    queries.substring_dedup: "n_words bigint, n_removed bigint, kept_sha256 string",
    queries.lm_scoring: (
        "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ),
    queries.quality_rules: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean"
    ),
    queries.language_id: "held_out boolean, lang_pred string, score double",
    queries.secret_scan: "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    queries.exact_dedup: "keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.personal_data: (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.packing: (
        "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    ),
    queries.source_mixing: "size bigint, source_size bigint, target double, taken bigint",
}


@pytest.mark.parametrize(
    "query", [queries.jaccard_join, queries.substring_dedup, queries.exact_dedup]
)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(
        query(spark, medium_dir).toArrow(),
        run_reference_query(medium_dir, query.__name__),
    )


@pytest.fixture(scope="module")
def on_null_rows(spark, tmp_path_factory):
    """Yield futures for each query's schema and rows. Queries run concurrently as none saturates the machine alone."""

    def run_query(query, data_dir):
        result = query(spark, str(data_dir))
        return result.dtypes, result.collect()

    pool, futures = ThreadPoolExecutor(4), {}
    for size in (0, 2):
        data_dir = tmp_path_factory.mktemp("nulls")
        pq.write_table(
            documents(spark, [(None,) * 4] * size).toArrow(),
            data_dir / "documents.parquet",
        )
        futures |= {
            (query, size): pool.submit(run_query, query, data_dir)
            for query in LEADING_COLUMNS
        }
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("size", [0, 2])
@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_or_all_null_input_yields_expected_schema_and_row_count(
    on_null_rows, query, size
):
    dtypes, rows = on_null_rows[query, size].result()
    assert ", ".join(map(" ".join, dtypes)).startswith(
        f"doc_id bigint, {LEADING_COLUMNS[query]}"
    )
    assert [row.doc_id for row in rows] == [None] * size


def test_span_digests_cover_base_span_types_in_order(spark, tmp_path):
    # The credentials and addresses are fake test data.
    text = f"é {'a' * 24} token=abcdef db://u:madeup@h 1.2.3.4 a@example.org"
    pq.write_table(
        documents(spark, [(1, text)]).select(COLUMNS).toArrow(),
        tmp_path / "documents.parquet",
    )
    secret_spans = "hex:2:26,assign:27:39"
    pii_spans = "email:64:77,ip:56:63"
    all_secret_spans = f"{secret_spans},url_login:42:54"
    assert queries.secret_scan(spark, str(tmp_path)).first() == (
        1,
        1,
        0,
        1,
        sha256(secret_spans),
        all_secret_spans,
    )
    assert queries.personal_data(spark, str(tmp_path)).first() == (
        1,
        1,
        1,
        0,
        0,
        sha256(pii_spans),
        pii_spans,
    )
