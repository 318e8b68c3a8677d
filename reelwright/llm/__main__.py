"""Command-line interface: ``python -m reelwright.llm JOB --tables FOLDER [--out FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from reelwright.llm.byte_bpe import bpe_digests
from reelwright.llm.exact_dedup import exact_copy_groups
from reelwright.llm.jaccard_join import near_copy_components
from reelwright.llm.language_id import document_languages
from reelwright.llm.mixing import source_mix_usage
from reelwright.llm.passage_dedup import documents_without_shared_passages
from reelwright.llm.quality import document_quality
from reelwright.llm.secret_scan import document_secrets
from reelwright.llm.token_store import stored_token_digests
from reelwright.llm.url_filter import page_url_verdicts
from reelwright.session import build_session

JOBS = (
    page_url_verdicts,
    document_languages,
    document_quality,
    document_secrets,
    exact_copy_groups,
    near_copy_components,
    documents_without_shared_passages,
    source_mix_usage,
    bpe_digests,
    stored_token_digests,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator on the full corpus with its default parameters."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "reelwright.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--tables", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--out", help="new Parquet folder for the result; else its top is shown"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    args = parser.parse_args(argv)
    result = jobs[args.job](build_session(args.master), args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
