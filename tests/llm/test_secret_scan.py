"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import re

from reelwright.llm.secret_scan import (
    BASE_RULES,
    SecretLedger,
    SecretRule,
    document_secrets,
)
from reelwright.scratch import create_small_dataframe
from reelwright.sources.warehouse import Warehouse
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(SECRET_RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_sample_matches_reference_scan(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    expected = [expected_row(row["doc_id"], row["text"]) for row in rows]
    assert_same_rows(document_secrets(spark, sample_dir).drop("spans"), expected)


def test_handles_match_boundaries_and_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord' : 'abcdef' token=short API_KEY=abcdef",
        "token=token: abcdefgh",
        "to\u212aen=abcdefgh",
        f"AKIA{'X' * 15} AKIA{'X' * 16}{'0' * 24}",
        f"{'a' * 23} {'a' * 24} secret={'0f' * 20}",
        "漢 passwd=abcdefgh " * 20_000,
    ]
    rows = [
        *enumerate(texts),
        (None, "b" * 30),
        (0, "c" * 30),
        (90, "see db://me:madeup@host"),
    ]
    write_documents(tmp_path / "documents.parquet", rows + rows[-4:])
    actual = collect_rows(document_secrets(spark, str(tmp_path)))
    assert_same_rows([row[:-1] for row in actual], [expected_row(*row) for row in rows])
    assert [row[-1] for row in actual if row[0] == 90] == ["url_password:6:19"]


def test_incremental_update_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def update_ledger(rules, rows) -> tuple[SecretLedger, int]:
        ledger = SecretLedger(spark, str(tmp_path), rules, keys=("path", "commit"))
        versions = create_small_dataframe(
            spark, rows, "path string, commit int, text string"
        )
        return ledger, ledger.update(with_conflicting_columns(versions))

    secret_text = "pin 1234 token=abcdef"
    pin_rule = SecretRule("pin", r"pin \d{4}")
    assert (
        update_ledger(
            BASE_RULES,
            [("a", 1, secret_text), ("b", 1, secret_text), ("a", 2, "mended")],
        )[1]
        == 2
    )
    assert (
        update_ledger(BASE_RULES, [("a", 2, "mended"), ("c", 3, secret_text)])[1] == 0
    )
    ledger, n_scanned = update_ledger((*BASE_RULES, pin_rule), [("c", 3, secret_text)])
    assert (
        n_scanned == 1 and Warehouse(spark, str(tmp_path)).read("findings").count() == 2
    )
    spans = [
        {"kind": "pin", "start": 0, "end": 8},
        {"kind": "assign", "start": 9, "end": 21},
    ]
    expected = [("a", 1, spans, []), ("b", 1, spans, []), ("c", 3, spans, [])]
    report = ledger.report().select("key.*", "spans", "unseen_rules")
    assert_same_rows(report, [*expected, ("a", 2, [], [pin_rule.version])])


def test_handles_empty_input(spark):
    ledger = SecretLedger(spark)
    assert ledger.update(documents(spark, [])) == 0 and not collect_rows(
        ledger.report()
    )
