"""Tests for source mixing: per-source targets, block packing and balanced interleaving."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelwright.llm.mixing import mix_sources, resample_documents, source_mix_usage
from tests.llm.texts import WORD_PATTERN, documents, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, read_table_rows


def make_sized_documents(spark, rows):
    """Build a documents DataFrame from (doc_id, word count, source) tuples."""
    doc_rows = [
        (doc_id, None if size is None else "w " * size, source)
        for doc_id, size, source in rows
    ]
    return with_conflicting_columns(documents(spark, doc_rows, ", source string"))


def compute_redistributed_targets(sizes: dict) -> dict:
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def test_sample_meets_source_targets(spark, sample_dir):
    docs = {row["doc_id"]: row for row in read_table_rows(sample_dir, "documents")}
    sizes, sampled_words = Counter(), Counter()
    for row in docs.values():
        sizes[row["source"]] += len(WORD_PATTERN.findall(row["text"]))
    targets = compute_redistributed_targets(sizes)
    rows = collect_rows(source_mix_usage(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(docs)
    for doc_id, size, source_size, target, n_sampled, source, _ in rows:
        assert (size, source_size) == (
            len(WORD_PATTERN.findall(docs[doc_id]["text"])),
            sizes[source],
        )
        assert target == pytest.approx(targets[source]) and 0 <= n_sampled <= 3 * size
        sampled_words[source] += n_sampled
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_redistributes_capped_targets_and_counts_edge_case_rows(spark):
    rows = [(1, 10, "B"), (2, 30, "a"), (2, 30, "a"), (3, 630, "é"), (None, 300, None)]
    rows += [(4, None, "B"), (5, 0, "😀")]
    mix = mix_sources(make_sized_documents(spark, rows), block_words=16)
    # Of 1,000 words, "B" is capped at 30, "a" at 180 and the empty source at 0; the rest is split 1:2.
    expected = [
        (1, 10, 10, 30.0, 30),
        (2, 60, 60, 180.0, 180),
        (3, 630, 630, 790 / 3, 263),
    ]
    expected += [
        (None, 300, 300, 1580 / 3, 527),
        (4, 0, 10, 30.0, 0),
        (5, 0, 0, 0.0, 0),
    ]
    assert_same_rows(mix.usage().drop("source", "first_slot"), expected)
    counts_by_id = Counter(
        row[0]
        for row in collect_rows(
            resample_documents(make_sized_documents(spark, rows), mix)
        )
    )
    assert counts_by_id == {1: 3, 2: 6, None: 2}


def test_schedule_is_balanced_and_independent_of_partitioning(spark, settings):
    rows = [(doc_id, 5 + doc_id % 31, "aabc"[doc_id % 4]) for doc_id in range(800)]
    docs = make_sized_documents(spark, [*rows, (800, 9_000, "a")])
    weights = {"a": 0.5, "b": 0.4, "c": 0.1}
    schedule_rows = collect_rows(mix_sources(docs, weights, block_words=20).schedule)
    blocks = defaultdict(list)
    word_offsets = defaultdict(list)
    for slot, block_offset, source, doc_id, epoch, first_word, n_words in sorted(
        schedule_rows
    ):
        assert block_offset == len(blocks[slot])
        blocks[slot] += [source] * n_words
        word_offsets[doc_id, epoch] += range(first_word, first_word + n_words)
    assert all(
        offsets == list(range(len(offsets))) for offsets in word_offsets.values()
    )
    assert sum(len(block) != 20 for block in blocks.values()) <= len(weights)
    block_counts = Counter()
    for n_blocks, block in enumerate(blocks.values(), start=1):
        (source,) = set(block)
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - n_blocks * weight) < 4
            for name, weight in weights.items()
        )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        mix_sources(docs.repartition(7), weights, block_words=20).schedule,
        schedule_rows,
    )


def test_resampled_files_preserve_schedule_order_and_source_weights(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_sized_documents(
        spark, [(doc_id, 10, "abcc"[doc_id // 500]) for doc_id in range(2_000)]
    )
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    mix = mix_sources(docs, weights, block_words=10)
    resample_documents(docs, mix).write.parquet(str(tmp_path / "mixed"))
    files = [
        pq.read_table(file).to_pydict()
        for file in sorted(tmp_path.glob("mixed/part-*"))
    ]
    expected_ids = [
        doc_id
        for _, _, doc_id in sorted(
            collect_rows(mix.schedule.select("slot", "place", "doc_id"))
        )
    ]
    assert (
        len(files) > 1
        and [doc_id for file in files for doc_id in file["doc_id"]] == expected_ids
    )
    for sources in (file["source"] for file in files):
        assert all(
            abs(sources.count(name) - len(sources) * w) < 4
            for name, w in weights.items()
        )


def test_duplicate_ids_do_not_cause_partition_skew(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i if i % 2 else None, f"w{i}", "a") for i in range(2_000)]
    docs = documents(spark, rows, ", source string")
    resampled = resample_documents(docs, mix_sources(docs))
    partition_sizes = Counter(collect_rows(resampled.select(F.spark_partition_id())))
    assert (
        partition_sizes.total() == len(rows)
        and max(partition_sizes.values()) < len(rows) / 4
    )


@pytest.mark.parametrize("rows", [[], [(1, 0, None)]])
def test_handles_input_with_no_words(spark, rows):
    usage = (
        mix_sources(make_sized_documents(spark, rows)).usage().select("target", "taken")
    )
    assert collect_rows(usage) == [(0.0, 0)] * len(rows)
