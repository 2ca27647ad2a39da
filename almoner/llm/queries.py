"""Queries that run each corpus operator on a data directory's ``documents`` and return compact, auditable results."""

import os
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import identifiers
from almoner.llm.documents import read_documents
from almoner.llm.exact_dedup import deduplicate
from almoner.llm.jaccard_join import JaccardJoin, SimilarityConfig
from almoner.llm.language_id import identify_languages, train_language_model
from almoner.llm.lm_scoring import score_documents
from almoner.llm.mixing import MixResult, mix_sources
from almoner.llm.packing import pack_chunks, tokenize_and_chunk
from almoner.llm.quality_rules import apply_quality_rules
from almoner.llm.sanitising import PrivacyPolicy, sanitise
from almoner.llm.secret_scan import BASE_RULES, scan_secrets
from almoner.llm.substring_dedup import remove_repeated_passages

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Most identifiers occur in only one text, and a term near one that is unique to that text, such as a name, is identifying.
PRIVACY_POLICY = PrivacyPolicy(min_texts=1, reach=8)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(
        read_documents(spark, data_dir),
        SimilarityConfig(width=3, threshold=Fraction(9, 10)),
    ).components()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, data_dir), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood, excluding one of seven folds (``held_out``) from model training."""
    return score_documents(read_documents(spark, data_dir), training=~_in_fold(2, of=7))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after per-source boilerplate removal."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of five folds (``held_out``) from model training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    predicted = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return a count per base rule, a digest of those rules' spans, and all spans."""
    scanned = scan_secrets(read_documents(spark, data_dir).select("doc_id", "text"))
    return scanned.select(
        "doc_id", *_span_summary(F.col("findings"), [rule.kind for rule in BASE_RULES])
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return deduplicate(read_documents(spark, data_dir)).drop("version")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return a count per identifier kind, a digest of those spans, and all spans."""
    sanitised = sanitise(read_documents(spark, data_dir), PRIVACY_POLICY)
    return sanitised.select("doc_id", *_span_summary(F.col("spans"), identifiers.KINDS))


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    return packing_manifest(read_documents(spark, data_dir), tokenizer_dir)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return standard_mix(
        read_documents(spark, data_dir), whole_documents=False
    ).by_document()


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed chunks with ``ids_crc32`` in place of ``ids``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(docs, tokenizer_file, END_ID)
    return pack_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def standard_mix(docs: DataFrame, whole_documents: bool = True) -> MixResult:
    """Sample 1.5 times the corpus with source weights cycling through 3, 1, 2, using each document at most twice."""
    return mix_sources(
        docs,
        weights=(3, 1, 2),
        share=1.5,
        max_passes=2,
        whole_documents=whole_documents,
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _span_summary(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        return F.array_join(
            F.transform(
                selected, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    counts = [
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
