"""Run one corpus job on a folder of tables and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from ordertrail.llm.jobs import JOBS
from ordertrail.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m ordertrail.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data-dir", required=True, help="the folder of tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"ordertrail {args.job}")
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
