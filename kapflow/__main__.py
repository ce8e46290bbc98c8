"""Run one job over a folder of input tables and write its result.

    spark-submit kapflow/__main__.py tax_form /data/statements /data/out/tax_form
    python -m kapflow tax_form /data/statements /data/out/tax_form --format csv

The job name is any job function of ``kapflow.plans`` or ``kapflow.streaming``.
"""

from __future__ import annotations

import argparse

from kapflow.plans import accounts, annual, bookings, catalog, exports, form, ledger, statements, trips
from kapflow.session import build_session
from kapflow.streaming import cash_stream, ledger_stream, statement_stream

JOB_MODULES = (accounts, annual, bookings, form, ledger, trips, statements, catalog, exports, statement_stream, ledger_stream, cash_stream)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kapflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("input", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the result (must not exist)")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    result = find_job(args.job)(spark, args.input)
    result.write.format(args.format).option("header", "true").save(args.output)


if __name__ == "__main__":
    main()
