"""Redact personal data, along with terms from which it could be inferred using the corpus.

Protected entities are the identifiers found in the texts plus any terms the caller specifies. The information content
of entity c is IC(c) = -log p(c), and term t discloses PMI(c; t) = log(p(c | t) / p(c)) of it. A term whose ratio
PMI / IC reaches a threshold is replaced with its nearest generalisation below the threshold, or redacted if there is
none (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from almoner.llm.arrays import text_blocks
from almoner.llm.documents import to_doc_id, select_keyed_documents
from almoner.llm.identifiers import Span, extract_digits, find_identifiers
from almoner.operators.aggregates import group_aggregate
from almoner.operators.lookups import (
    materialize_lookup,
    join_lookup,
    join_with_bloom_filter,
    salted_join,
)
from almoner.sources.scratch import materialize_as_parquet

REDACTION_PLACEHOLDER = "[REDACTED]"

_TERM_PATTERN = re.compile(r"\w+")
_SPAN_ARROW_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("replacement", pa.string()),
    ]
)
_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: int, end: int, replacement: string>>"
)
_TERMS_ARROW_TYPE = pa.list_(pa.string())
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class PrivacyPolicy:
    """Configuration for protected entities and disclosure thresholds.

    If several texts mention an entity, every term in those texts co-occurs with it. If only one text does, just the
    ``reach`` terms on either side of a mention count. A term is risky if it co-occurs with the entity in at least
    ``min_texts`` distinct texts and discloses at least ``max_disclosure`` of the entity's information content.
    ``protected_terms`` and ``broader_terms`` must be lowercase. Numbers are generalised by masking one digit at a time.
    """

    max_disclosure: float = 0.95
    min_texts: int = 3
    reach: int = 20
    protected_terms: Collection[str] = frozenset()
    broader_terms: Mapping[str, str] = field(default_factory=dict)

    def generalisations(self, term: str) -> list[str]:
        """Return the generalisations of a term, from most to least specific."""
        if term.isdigit() and term not in self.broader_terms:
            return [
                term[:prefix_len].ljust(len(term), "#")
                for prefix_len in range(min(len(term) - 1, 8), 0, -1)
            ]
        chain = [term]
        while (parent := self.broader_terms.get(chain[-1])) and parent not in chain:
            chain.append(parent)
        return chain[1:]

    def implied(self, raw_terms: Iterable[str]) -> list[str]:
        """Return the distinct lowercased terms together with all their generalisations."""
        terms = set(map(str.lower, raw_terms))
        generalisable = {
            *filter(str.isdigit, terms),
            *(terms & self.broader_terms.keys()),
        }
        return list(terms.union(*map(self.generalisations, generalisable)))

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entities in a text."""
        matches = _TERM_PATTERN.finditer(text) if self.protected_terms else ()
        protected_spans = [
            Span("protected", *match.span(), REDACTION_PLACEHOLDER)
            for match in matches
            if match[0].lower() in self.protected_terms
        ]
        return find_identifiers(text) + protected_spans


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return the ``doc_id``, sensitive ``spans`` and ``sanitised_text`` for each row.

    Spans are (kind, start, end, replacement), ordered by kind and then start. The kinds are email, ip, card, phone,
    ``protected`` for caller-specified terms, and ``revealing`` for risky terms outside all other spans. In the text,
    overlapping spans are merged and use the first span's replacement. Duplicate texts count once in all estimates, so
    they add no evidence. A null text is treated as empty and has no spans, a null id stays null, and other columns are
    ignored.
    """
    keyed_df = select_keyed_documents(docs)
    risky_terms_df = (
        _find_risky_term_occurrences(keyed_df, policy)
        .groupBy("version")
        .agg(F.collect_set("term").alias("risky"))
    )

    def sanitise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            texts, risky_terms = block["text"].to_pylist(), block["risky"].to_pylist()
            spans = [
                _find_sensitive_spans(text, set(terms or ()), policy)
                for text, terms in zip(texts, risky_terms, strict=True)
            ]
            columns = [
                block["doc_id"],
                pa.array(spans, pa.list_(_SPAN_ARROW_TYPE)),
                pa.array(map(_replace_spans, texts, spans)),
            ]
            yield pa.record_batch(columns, ["doc_id", "spans", "sanitised_text"])

    joined_df = join_with_bloom_filter(
        keyed_df, risky_terms_df, ["version"], "left"
    ).select(to_doc_id().alias("doc_id"), "text", "risky")
    return joined_df.mapInArrow(
        sanitise_batches,
        f"doc_id bigint, spans {_SPANS_SQL_TYPE}, sanitised_text string",
    )


def disclosure_risks(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return the ``disclosure`` score (at most 1) of each ``entity`` and ``term`` pair that meets ``min_texts``."""
    keyed_df = select_keyed_documents(docs)
    return _compute_risks(
        keyed_df,
        materialize_as_parquet(_extract_entity_contexts(keyed_df, policy)),
        policy,
    )


def _compute_risks(
    df: DataFrame, contexts_df: DataFrame, policy: PrivacyPolicy
) -> DataFrame:
    copy_counts_df = materialize_as_parquet(
        group_aggregate(df, ["version"], copies=F.count("*"))
    )
    with_copies_df = join_with_bloom_filter(
        df, copy_counts_df.where(F.col("copies") > 1), ["version"], "left"
    )
    weighted_terms_df = _explode_terms(
        with_copies_df.select("text", F.coalesce("copies", F.lit(1)).alias("copies")),
        policy,
    )
    term_counts_df = group_aggregate(
        weighted_terms_df, ["term"], with_term=F.round(F.sum(1 / F.col("copies")))
    )

    text_count = F.count("*")
    mentions_df = contexts_df.withColumn("entity", F.explode("entities"))
    pair_counts_df = group_aggregate(
        mentions_df.withColumn("term", F.explode("terms")),
        ["entity", "term"],
        with_both=text_count,
    )
    frequent_pairs_df = materialize_as_parquet(
        pair_counts_df.where(F.col("with_both") >= policy.min_texts)
    )
    entity_counts_df = group_aggregate(mentions_df, ["entity"], with_entity=text_count)
    counts_df = join_lookup(
        salted_join(frequent_pairs_df, term_counts_df, ["term"], "inner"),
        entity_counts_df,
        ["entity"],
    )

    information_content = F.log(copy_counts_df.count() / F.col("with_entity"))
    # An entity mentioned in every text has zero information content, so there is nothing to disclose.
    disclosure = F.zeroifnull(
        1
        + F.try_divide(
            F.log(F.col("with_both") / F.col("with_term")), information_content
        )
    )
    return counts_df.withColumn("disclosure", disclosure)


def _find_risky_term_occurrences(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Find the risky terms in each text. Only terms that also occur outside an entity's context need a corpus scan."""
    contexts_df = materialize_as_parquet(_extract_entity_contexts(df, policy))
    risks_df = _compute_risks(df, contexts_df, policy).where(
        F.col("disclosure") >= policy.max_disclosure
    )
    risky_terms_df = materialize_as_parquet(
        group_aggregate(
            risks_df,
            ["term"],
            strays=F.bool_and(F.col("with_term") > F.col("with_both")),
        )
    )
    context_terms_df = contexts_df.select("version", F.explode("terms").alias("term"))
    occurrences_df = salted_join(
        context_terms_df, risky_terms_df, ["term"], "inner"
    ).select("version", "term")
    out_of_context_lookup = materialize_lookup(
        risky_terms_df.where("strays").select("term")
    )
    if out_of_context_lookup.is_empty:
        return occurrences_df
    return occurrences_df.union(
        out_of_context_lookup.join_to(
            _explode_terms(df.select("text", "version"), policy), ["term"], "left_semi"
        )
    )


def _extract_entity_contexts(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each text's ``entities`` and their co-occurring ``terms``, listing an entity once per distinct text."""
    windows_df = materialize_as_parquet(
        _extract_mention_windows(df, policy).dropDuplicates(["version", "entity"])
    )
    entity_lookup = materialize_lookup(
        group_aggregate(windows_df, ["entity"], shared=F.count("*") > 1)
    )
    unshared_df = entity_lookup.narrowed(~F.col("shared"), F.col("entity")).join_to(
        windows_df, ["entity"]
    )
    shared_df = entity_lookup.narrowed(F.col("shared"), F.col("entity")).join_to(
        windows_df.drop("terms"), ["entity"]
    )

    entities_by_text_df = group_aggregate(
        shared_df, ["version"], entities=F.collect_list("entity")
    )
    texts_df = join_with_bloom_filter(
        df.select("version", "text"), entities_by_text_df, ["version"]
    )
    full_contexts_df = _extract_term_lists(texts_df, policy).dropDuplicates(["version"])
    return unshared_df.select(
        "version", F.array("entity").alias("entities"), "terms"
    ).unionByName(full_contexts_df)


def _extract_mention_windows(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """For each ``entity`` in a row's text, return the ``terms`` within ``policy.reach`` of any of its mentions."""
    schema = pa.schema(
        [("version", pa.int64()), ("entity", pa.string()), ("terms", _TERMS_ARROW_TYPE)]
    )

    def extract_windows(version: int, text: str) -> Iterator[dict]:
        mentions = policy.mentions(text)
        terms = _terms_outside_spans(text, mentions) if mentions else []
        terms_by_entity = defaultdict(set)
        for kind, start, end, _ in mentions:
            mention_text = text[start:end]
            entity = f"{kind}:{extract_digits(mention_text) if kind in ('card', 'phone') else mention_text.lower()}"
            next_idx = bisect_left(terms, start, key=re.Match.start)
            terms_by_entity[entity].update(
                term[0]
                for term in terms[
                    max(0, next_idx - policy.reach) : next_idx + policy.reach
                ]
            )
        for entity, context_terms in terms_by_entity.items():
            yield {
                "version": version,
                "entity": entity,
                "terms": policy.implied(context_terms),
            }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            contexts = [
                context
                for row in block.to_pylist()
                for context in extract_windows(**row)
            ]
            yield pa.RecordBatch.from_pylist(contexts, schema)

    return df.select("version", "text").mapInArrow(
        process_batches, "version bigint, entity string, terms array<string>"
    )


def _explode_terms(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Explode ``text`` into one row per distinct ``term``, including generalisations, and keep the other columns."""
    return (
        _extract_term_lists(df, policy)
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )


def _extract_term_lists(df: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Replace ``text`` with a ``terms`` array of its distinct terms and their generalisations."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            terms = [
                policy.implied(_TERM_PATTERN.findall(text))
                for text in block["text"].to_pylist()
            ]
            yield block.drop_columns("text").append_column(
                "terms", pa.array(terms, _TERMS_ARROW_TYPE)
            )

    return df.mapInArrow(
        extract_terms, df.drop("text").schema.add("terms", ArrayType(StringType()))
    )


def _terms_outside_spans(text: str, spans: list[Span]) -> list[re.Match]:
    terms = list(_TERM_PATTERN.finditer(text))
    covered = set()
    for span in spans:
        first_idx = bisect_right(terms, span.start, key=re.Match.end)
        covered.update(
            range(first_idx, bisect_left(terms, span.end, key=re.Match.start))
        )
    return [term for idx, term in enumerate(terms) if idx not in covered]


def _find_sensitive_spans(
    text: str, risky_terms: set[str], policy: PrivacyPolicy
) -> list[Span]:
    spans = policy.mentions(text)
    for match in _terms_outside_spans(text, spans) if risky_terms else ():
        if (term := match[0].lower()) in risky_terms:
            safe_terms = (
                candidate
                for candidate in policy.generalisations(term)
                if candidate not in risky_terms
            )
            replacements = (
                candidate
                for candidate in safe_terms
                if candidate not in policy.protected_terms
            )
            spans.append(
                Span(
                    "revealing",
                    *match.span(),
                    next(replacements, REDACTION_PLACEHOLDER),
                )
            )
    return spans


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
