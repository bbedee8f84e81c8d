"""Run one corpus job, and show the start of its result or save all of it."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("tallyhouse.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
            subparser.add_argument(
                "--input", required=True, help="folder of the corpus's tables"
            )
            subparser.add_argument(
                "--save", help="new folder for the result as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(build_session(args.master), args.input)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
