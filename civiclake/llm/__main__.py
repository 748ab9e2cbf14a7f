"""Run a corpus job from the command line: ``python -m civiclake.llm --help``."""

from civiclake.cli import main
from civiclake.llm import jobs

JOBS = (
    jobs.main_texts,
    jobs.archived_pages,
    jobs.secret_findings,
    jobs.quality_scores,
    jobs.near_duplicates,
    jobs.document_digests,
    jobs.benchmark_overlap,
    jobs.source_mix,
    jobs.shard_assignments,
    jobs.training_chats,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
