"""Run one corpus job and write its result: `python -m gondola.llm <job> --data DIR --out DIR`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from gondola.llm import jobs
from gondola.session import build_session

JOBS = (
    jobs.benchmark_contamination,
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.language_id,
    jobs.url_verdicts,
    jobs.secret_scan,
    jobs.token_files,
    jobs.main_text,
    jobs.nearest_neighbours,
    jobs.toxicity,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="gondola.llm", description="Prepare a training corpus."
    )
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--out", required=True, help="folder in which the job's own is made"
    )
    args = parser.parse_args(argv)
    job = jobs_by_name[args.job]
    job_kwargs = {"out_dir": args.out} if job is jobs.token_files else {}
    job(build_session(), args.data, **job_kwargs).write.parquet(
        f"{args.out}/{args.job}"
    )


if __name__ == "__main__":
    main()
