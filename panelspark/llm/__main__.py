"""CLI entry point for the corpus jobs: `python -m panelspark.llm <job> <data_dir> [options]`."""

from collections.abc import Sequence

from panelspark.cli import run_command
from panelspark.llm import jobs

JOBS = (
    jobs.quality_scores,
    jobs.document_languages,
    jobs.near_duplicates,
    jobs.secret_report,
    jobs.source_mixture,
    jobs.packed_pieces,
    jobs.token_files,
    jobs.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job and write or display its result."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    run_command(
        "python -m panelspark.llm",
        "Run one job over a folder of corpus tables.",
        jobs_by_name,
        argv,
    )


if __name__ == "__main__":
    main()
