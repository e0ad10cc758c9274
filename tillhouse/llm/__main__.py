"""Run one of the text plans over a landing folder, and show its result or write it as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm import plans
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected plan."""
    plans_by_name = {plan.__name__: plan for plan in plans.PLANS}
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:26}{plan.__doc__}" for name, plan in plans_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "plan", choices=plans_by_name, metavar="PLAN", help="one of those below"
    )
    parser.add_argument("--landing", required=True, help="the folder of landed tables")
    parser.add_argument(
        "--output", help="a new folder for the result; else its head is shown"
    )
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    args = parser.parse_args(argv)
    result_df = plans_by_name[args.plan](build_session(args.master), args.landing)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=60)


if __name__ == "__main__":
    main()
