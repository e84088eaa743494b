"""Command-line entry point for the corpus jobs: ``python -m veilframe.llm <job> --tables <folder>``."""

from veilframe import cli
from veilframe.llm import jobs

JOBS = (
    jobs.personal_data,
    jobs.languages,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_passages,
    jobs.repeated_bytes,
    jobs.benchmark_leaks,
    jobs.token_counts,
    jobs.piece_round_trip,
    jobs.url_verdicts,
    jobs.benchmark_neighbours,
    jobs.whitened_embeddings,
    jobs.text_scores,
)

if __name__ == "__main__":
    cli.main(jobs={job.__name__: job for job in JOBS})
