"""Run a job from the command line: `python -m threatlake <job> <data_dir>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from threatlake.plans import imports, jobs, discover_jobs
from threatlake.session import build_session


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Callable] | None = None
) -> None:
    """Run one of the `available` jobs, which default to the jobs in `threatlake.plans`."""
    available = available or jobs() | discover_jobs(imports)
    parser = argparse.ArgumentParser(
        prog="threatlake",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}: {job.__doc__.splitlines()[0]}"
            for name, job in available.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=available, metavar="job")
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--work-dir", help="where a job that keeps tables, state or models puts them"
    )
    parser.add_argument(
        "--collected",
        nargs=2,
        type=date.fromisoformat,
        metavar="DAY",
        help="the first and last UTC day of a report",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    job = available[args.job]
    job_kwargs = {
        name: value
        for name in ("work_dir", "collected")
        if (value := getattr(args, name))
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threatlake").setLevel(logging.INFO)

    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
