"""Run one job from the command line.

    python -m centerline <job> --tables DIR [--out PATH] [--format parquet|csv]
                         [--param name=value ...] [--master local[8]]

Without ``--out`` the first rows are printed. Parameters are passed to the
job as keyword arguments, as whole numbers or booleans where it takes these.
Report runs also take their settings this way, for example
``--param test_mode=false --param cc=team@example.com``. The output path must
not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from dataclasses import fields

from centerline.catalog import JOBS
from centerline.plans.report_run import RunOptions
from centerline.session import build_session


def _value(text: str, kind: str):
    """``text`` as the type that a parameter's annotation names."""
    kinds = kind.split(" | ")
    if "bool" in kinds:
        if text.lower() not in ("true", "false"):
            raise ValueError(f"{text!r} is neither true nor false")
        return text.lower() == "true"
    return int(text) if "int" in kinds else text


def job_arguments(job, params: dict[str, str]) -> dict:
    """Keyword arguments of ``job`` from named texts; settings of report runs go into ``opts``."""
    kinds = {name: str(p.annotation) for name, p in list(inspect.signature(job).parameters.items())[2:]}
    settings = {f.name: str(f.type) for f in fields(RunOptions)} if kinds.pop("opts", None) else {}
    unknown = sorted(set(params) - set(kinds) - set(settings))
    if unknown:
        raise ValueError(f"no parameter(s) {', '.join(unknown)}; there are "
                         f"{', '.join([*kinds, *settings]) or 'none'}")
    values = {name: _value(text, (kinds | settings)[name]) for name, text in params.items()}
    chosen = {name: values.pop(name) for name in set(settings) - set(kinds) if name in values}
    return values | ({"opts": RunOptions(**chosen)} if chosen else {})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="centerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    try:
        arguments = job_arguments(job, params)
    except ValueError as error:
        parser.error(f"{args.job}: {error}")
    spark = build_session(app_name=f"centerline-{args.job}", master=args.master)
    result = job(spark, args.tables, **arguments)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
