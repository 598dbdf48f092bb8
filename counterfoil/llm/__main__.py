"""CLI entry point for the corpus jobs: `python -m counterfoil.llm JOB FOLDER`."""

from counterfoil.cli import build_job_parser, run_command
from counterfoil.llm import jobs
from counterfoil.plans.catalog import get_module_jobs

if __name__ == "__main__":
    parser, _ = build_job_parser(
        "counterfoil.llm", "Jobs that prepare text for training.", get_module_jobs(jobs)
    )
    run_command(parser)
