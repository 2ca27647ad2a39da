"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, regardless of name, and every stage accepts an empty table. The first stage drops
null and empty texts; a later stage run on its own handles them the same way as its underlying operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.documents import (
    to_internal_id,
    read_documents,
    join_document_rows,
    unpack_row,
    pack_row,
)
from almoner.llm.exact_dedup import deduplicate
from almoner.llm.jaccard_join import JaccardJoin
from almoner.llm.quality_rules import apply_quality_rules
from almoner.llm.queries import packing_manifest, standard_mix
from almoner.session import build_session
from almoner.sources.scratch import temporary_checkpoints
from almoner.sources.warehouse import Warehouse


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, strip boilerplate lines and update ``n_chars`` to match."""
    passed_df = apply_quality_rules(
        docs.select("doc_id", "text", "source", pack_row().alias("row"))
    ).where("kept")
    overrides = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = F.when(F.col("n_lines_removed") > 0, length).otherwise(
            F.col("row.n_chars")
        )
    return unpack_row(passed_df, docs.columns, **overrides)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and texts that differ only in whitespace, keeping one row with the smallest ID."""
    retained_df = (
        deduplicate(docs).where("kept").select(to_internal_id().alias("id"), "version")
    )
    return unpack_row(join_document_rows(docs, retained_df), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Texts with no words are never clustered, so each distinct pair of ID and such a text is kept once.
    """
    return unpack_row(
        join_document_rows(docs, JaccardJoin(docs).representatives()), docs.columns
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the standard mix. Each appears zero, one or two times."""
    return standard_mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the packed 4,096-token sequences. A repeated document is packed each time."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to ``corpus/<stage>`` and reading it back.

    Without ``out_dir``, results go to shared scratch storage that is kept for the lifetime of the application.
    """
    warehouse = Warehouse(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_checkpoints():
            docs = warehouse.write_table(stage(spark, docs, sf_dir), "corpus", name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.out_dir)
