"""Incrementally scan all file versions for secrets, applying each rule only once per distinct content.

Content is identified by its SHA-256 hash, the *blob*. A ledger directory records which rule versions have been applied
to each blob, along with their findings. Only built-in Spark functions are used.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm.documents import let, text_or_empty, unpack_row, pack_row
from almoner.operators.lookups import join_with_bloom_filter
from almoner.sources.storage import list_committed_dirs
from almoner.sources.warehouse import Warehouse

_FINDINGS_SQL_TYPE = (
    "array<struct<rule_version: string, kind: string, start: int, end: int>>"
)
_SCANS_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_SQL_TYPE}"
)
_SCANS_TABLE = "scans"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    Matches whose secret group is shorter than ``min_length`` are dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule's fields, so any edit produces a new version."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:([^\s/@]++)@", 1, 4),
    SecretRule(
        "auth_header",
        r"Authorization:\x20*+(?:Bearer|Basic)\x20++([\w+/.~=-]++)",
        1,
        12,
    ),
    # Token prefixes used by GitHub, GitLab, Slack, Stripe and Google.
    SecretRule(
        "service_token",
        r"(?<![\w-])(?:gh[oprsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
)


class ScanLedger:
    """Scan history stored in a directory (a new scratch directory by default). Stores offsets, never secret values.

    Each run writes its own table, which is visible only once committed. An interrupted run can safely be retried.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str | None = None):
        self._store = Warehouse(spark, ledger_dir)

    def scans(self) -> DataFrame | None:
        """Return the applied ``rule_versions`` and ``findings`` per run and ``blob``, or None if there are no runs."""
        run_dirs = list_committed_dirs(
            self._store.spark, self._store.path(_SCANS_TABLE, "run-*")
        )
        return (
            self._store.spark.read.schema(_SCANS_SCHEMA).parquet(*run_dirs)
            if run_dirs
            else None
        )

    def update(
        self, versions_df: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Scan the (``text``, rule) pairs not yet in the ledger and return the appended rows."""
        contents_df = versions_df.select(
            _content_hash().alias("blob"), text_or_empty().alias("text")
        )
        requested_versions = F.lit([rule.version for rule in rules])
        if (scans_df := self.scans()) is None:
            pending_df = contents_df.dropDuplicates(["blob"]).withColumn(
                "rule_versions", requested_versions
            )
        else:
            applied_df = scans_df.groupBy("blob").agg(
                F.flatten(F.collect_set("rule_versions")).alias("seen")
            )
            missing_versions = F.coalesce(
                F.array_except(requested_versions, "seen"), requested_versions
            ).alias("rule_versions")
            missing_df = (
                contents_df.select("blob")
                .distinct()
                .join(applied_df, "blob", "left")
                .select("blob", missing_versions)
            )
            pending_df = join_with_bloom_filter(
                contents_df, missing_df.where(F.size("rule_versions") > 0), ["blob"]
            ).dropDuplicates(["blob"])
        findings = F.concat(*[_find_rule_matches(rule) for rule in rules]).alias(
            "findings"
        )
        scanned_df = pending_df.select("blob", "rule_versions", findings)
        return self._store.write_table(
            scanned_df, _SCANS_TABLE, f"run-{uuid.uuid4().hex}"
        )


def scan_secrets(
    versions_df: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan each row's ``text`` for secrets and add its ``blob`` hash and ``findings``.

    Findings are (kind, start, end) with end-exclusive code point offsets, sorted by start and then by rule order.
    Only ``text`` is read; other columns, such as path or commit, pass through unless they share an output column's
    name. A null or empty text has no findings, and duplicate rows each get the same findings. Ledger findings from
    rules that are no longer in ``rules`` are excluded.
    """
    ledger = ScanLedger(versions_df.sparkSession, ledger_dir)
    ledger.update(versions_df, rules)

    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    findings_df = (
        ledger.scans()
        .select("blob", F.inline("findings"))
        .withColumn("rule_no", rule_position)
        .where("rule_no > 0")
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rule_no", "kind", "end"))
    )
    spans = F.transform(
        sorted_findings,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    blob_findings_df = findings_df.groupBy("blob").agg(spans.alias("findings"))

    joined_df = join_with_bloom_filter(
        versions_df.select(pack_row().alias("row"), _content_hash().alias("blob")),
        blob_findings_df,
        ["blob"],
        "left",
    )
    return unpack_row(
        joined_df,
        versions_df.columns,
        blob=F.lower(F.hex("blob")),
        findings=F.coalesce("findings", F.array()),
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return a rule's findings. Spark does not return match offsets, so derive them from match and gap lengths."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def to_finding(match: Column) -> Column:
        start = match["end"] - F.length(match["whole"])
        return F.struct(F.lit(rule.version), F.lit(rule.kind), start, match["end"])

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = F.regexp_extract_all(text, pattern, rule.secret_group)
        zipped = F.arrays_zip(matches, secrets, ends).cast(
            "array<struct<whole: string, secret: string, end: int>>"
        )
        return F.transform(
            F.filter(
                zipped, lambda match: F.length(match["secret"]) >= rule.min_length
            ),
            to_finding,
        )

    has_matches = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    findings = let(F.regexp_extract_all(text, pattern, 0), locate_matches).cast(
        _FINDINGS_SQL_TYPE
    )
    return F.when(has_matches, findings).otherwise(F.array().cast(_FINDINGS_SQL_TYPE))


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in O(n log n) by doubling the stride; appending to an array would be O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            sums,
            lambda value, idx: value + F.coalesce(F.get(sums, idx - stride), F.lit(0)),
        )

    def accumulate(values: Column) -> Column:
        steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int"))
        return F.aggregate(steps, values, add_shifted)

    return let(numbers, accumulate)
