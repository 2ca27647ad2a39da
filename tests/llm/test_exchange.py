from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from almoner.llm.arrays import Ragged, Words, text_blocks
from almoner.llm.documents import select_keyed_documents
from almoner.llm.exchange import with_corpus_counts
from almoner.session import session_settings
from tests.llm.corpus import documents, random_text, words


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\x00é \t\n\x1c\x85\xa0", "c" * 7, "c" * 31])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_block_words_match_reference_split_and_only_equal_words_share_a_hash(texts):
    word_blocks = [
        Words.of(block["text"])
        for block in text_blocks([pa.record_batch({"text": texts})], 400)
    ]
    assert np.concatenate([block.counts for block in word_blocks]).tolist() == [
        len(words(text)) for text in texts
    ]
    word_hashes = [
        pair
        for block in word_blocks
        for pair in zip(block.values.to_pylist(), block.hashes().tolist(), strict=True)
    ]
    assert [word for word, _ in word_hashes] == words(" ".join(texts))
    assert (
        len(set(word_hashes))
        == len(dict(word_hashes))
        == len({word_hash for _, word_hash in word_hashes})
    )


def test_corpus_counts_are_correct_when_tasks_fail_midway_and_are_retried(
    spark, tmp_path
):
    def inject_failure_once(step):
        context = TaskContext.get()
        marker = tmp_path / f"{step}-{context.partitionId()}"
        if marker.exists() and context.attemptNumber() == 0:
            (tmp_path / f"died-{step}").touch()
            raise ConnectionError("A failure made up for the test.")
        marker.touch()

    def extract_keys(texts):
        inject_failure_once("asking")
        tokenized = Words.of(texts)
        return Ragged(tokenized.hashes(), tokenized.offsets)

    def sum_counts(batch, counts):
        inject_failure_once("finishing")
        return pa.table({"id": batch["id"], "total": counts.sums()})

    rows = [(i, random_text(i, i % 30, 200)) for i in range(300)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        docs = select_keyed_documents(documents(spark, rows)).repartition(3, "version")
        actual = dict(
            with_corpus_counts(
                docs, extract_keys, 0, sum_counts, "id bigint, total bigint"
            ).collect()
        )

    counts = Counter(word for _, text in rows for word in words(text))
    assert actual == {
        doc_id: sum(counts[word] for word in words(text)) for doc_id, text in rows
    }
    assert len(list(tmp_path.glob("died-*"))) == 2
