"""Run one job from the command line (for example under spark-submit).

    python -m encore listening_trends --warehouse /data/wh --out /data/out/trends
    python -m encore top_artists --warehouse /data/wh --param start=2024-11-01 --param limit=10

Without --out the first rows are printed. Parameters are passed to the job by keyword.
"""

from __future__ import annotations

import argparse
import inspect

from encore.plans import jobs
from encore.session import get_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description="Run one encore job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--warehouse", required=True, help="folder holding the stored tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _value(value)
    spark = get_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.warehouse, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
