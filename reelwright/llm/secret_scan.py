"""Incremental secret scanning, with a ledger so that no rule scans the same content twice.

Each version of each path maps to a blob, identified by the SHA-256 of its text. The ledger records
which rule versions have scanned which blobs, along with their findings. An update scans only the
missing pairs: new content with all rules, and existing content with new or modified rules. Findings
are stored once per blob and joined back to every path that references it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwright.functions.expressions import let, literal_map
from reelwright.llm.corpus import read_corpus, text_or_empty
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, create_scratch_folder
from reelwright.sources.warehouse import Snapshot, Warehouse


class SecretRule(NamedTuple):
    """A rule that finds the leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must not produce empty matches. A match is dropped if its capture ``group`` has
    fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,128}+:[^\s/@]{3,128}+@"),
)


def _content_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _find_matches(rule: SecretRule) -> Column:
    """Return each match's length, end offset from the previous match's end, and validity flag."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def build_match_struct(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            F.length(part["match"]).alias("length"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            (F.length(part["checked"]) >= rule.min_length).alias("counts"),
        )

    def build_match_array(matches: Column) -> Column:
        parts = F.arrays_zip(
            matches.alias("match"),
            F.slice(F.split(text, pattern), 1, F.size(matches)).alias("gap"),
            F.regexp_extract_all(text, pattern, rule.group).alias("checked"),
        )
        return F.when(F.size(matches) > 0, F.transform(parts, build_match_struct))

    needs_scan = F.array_contains("rules", rule.version)
    return F.when(
        needs_scan, let(F.regexp_extract_all(text, pattern, 0), build_match_array)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each row's ``text`` with the rules in its ``rules`` column and return matching spans."""
    all_matches = F.flatten(F.array_compact(F.array(*map(_find_matches, rules))))
    matches = (
        blobs.select("blob", F.posexplode(all_matches))
        .select("blob", "pos", "col.*")
        .distinct()
    )
    end = F.sum("advance").over(Window.partitionBy("blob", "rule").orderBy("pos"))
    spans = matches.withColumns({"start": end - F.col("length"), "end": end})
    return spans.where("counts").select("blob", "rule", "start", "end")


class SecretLedger:
    """A scan ledger stored in ``folder``. The ``keys`` identify a version, e.g. path and commit.

    Null text is treated as empty and has no findings. Texts are never truncated. Null is a valid
    key value. Rows with the same keys and text are deduplicated into one version, while rows with
    the same keys but different texts are separate versions. Empty input produces empty output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
        keys: Sequence[str] = ("doc_id",),
    ):
        self._store = Warehouse(
            spark, folder or create_scratch_folder(spark, "secret-ledger")
        )
        self._rules, self._keys = rules, keys

    def update(self, versions: DataFrame) -> int:
        """Record the given versions, run pending scans and return the number of blobs scanned.

        The ledger does not store text, so pass existing versions again after changing the rules.
        Each update is committed atomically.
        """
        texts = versions.select(
            F.struct(*self._keys).alias("key"),
            _content_hash(),
            text_or_empty().alias("text"),
        )
        blob_refs = materialize(texts.select("key", "blob").distinct(), "addresses")
        with self._store.change() as txn:
            # Take each blob's text from a single key so that heavily duplicated blobs cause no skew.
            blobs = blob_refs.groupBy("blob").agg(
                F.min(F.xxhash64("key")).alias("holder")
            )
            pending = self._with_unseen_rules(blobs, txn).where(F.size("rules") > 0)
            txn.append("scans", pending)
            pending = txn.read_last_append("scans")
            blob_texts = texts.select("blob", F.xxhash64("key").alias("holder"), "text")
            txn.append(
                "findings",
                _scan_blobs(blob_texts.join(pending, ["blob", "holder"]), self._rules),
            )
            if txn.exists("versions"):
                blob_refs = blob_refs.join(
                    txn.read("versions"), ["key", "blob"], "left_anti"
                )
            txn.append("versions", blob_refs)
        return pending.count()

    def report(self) -> DataFrame:
        """Return each recorded version's ``key`` struct, ``blob``, ``spans`` and ``unseen_rules``.

        A span has a ``kind`` and ``start`` and ``end`` offsets in code points. Only spans from the
        current rules are included, sorted by start and then by rule order. ``unseen_rules`` lists
        the current rules yet to scan the blob, so "not scanned" is never mistaken for "clean".
        """
        snapshot = self._store.snapshot()
        rule_indices = literal_map(
            {rule.version: index for index, rule in enumerate(self._rules)}
        )
        kinds = F.lit([rule.kind for rule in self._rules])
        findings = snapshot.read("findings").withColumn(
            "place", F.try_element_at(rule_indices, "rule")
        )
        spans = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "place", "end"))),
            lambda span: F.struct(
                kinds[span["place"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        blob_spans = (
            findings.where("place IS NOT NULL")
            .groupBy("blob")
            .agg(spans.alias("spans"))
        )
        blobs = self._unseen_rules(snapshot).join(blob_spans, "blob", "left")
        return lookup_join(snapshot.read("versions"), blobs, ["blob"]).select(
            "key",
            "blob",
            F.coalesce("spans", F.array()).alias("spans"),
            F.col("rules").alias("unseen_rules"),
        )

    def _all_rules(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _unseen_rules(self, snapshot: Snapshot) -> DataFrame:
        unseen = F.array_except(self._all_rules(), F.flatten(F.collect_list("rules")))
        return snapshot.read("scans").groupBy("blob").agg(unseen.alias("rules"))

    def _with_unseen_rules(self, blobs: DataFrame, snapshot: Snapshot) -> DataFrame:
        if not snapshot.exists("scans"):
            return blobs.withColumn("rules", self._all_rules())
        joined = blobs.join(self._unseen_rules(snapshot), "blob", "left")
        return joined.withColumn("rules", F.coalesce("rules", self._all_rules()))


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document."""
    ledger = SecretLedger(spark)
    ledger.update(read_corpus(spark, data_dir))
    kinds = [rule.kind for rule in BASE_RULES]
    return ledger.report().select(
        "key.doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )
