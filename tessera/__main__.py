"""Run one job and write its result.

    python -m tessera devices.flicker_counts /data/tables /data/out/flicker_counts [--format parquet]
        [--param threshold_s=3600] [--master local[8]]
    python -m tessera --list

The job is ``<module>.<function>`` of :mod:`tessera.plans`; ``--param`` passes keyword parameters
(integers, floats and text). Under spark-submit the existing session is used.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

from tessera.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def list_jobs() -> list[tuple[str, str]]:
    """Every job in :mod:`tessera.plans`: ``module.function`` and the first line of its docstring."""
    import tessera.plans as plans

    jobs = []
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = str(signature.return_annotation) == "DataFrame"
            if (fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]
                    and returns_frame):
                jobs.append((f"{info.name}.{name}", (fn.__doc__ or "").strip().split("\n")[0]))
    return sorted(jobs)


def main(argv: list[str] | None = None) -> None:
    if argv is None:
        import sys
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name, summary in list_jobs():
            print(f"{name:55s} {summary}")
        return
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function of tessera.plans, e.g. devices.flicker_counts (--list shows all)")
    parser.add_argument("data_dir", help="folder with one Parquet file per input table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    parser.add_argument("--master", default=None, help="master URL when no session exists yet")
    args = parser.parse_args(argv)

    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), function_name)
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = SparkSession.getActiveSession() or (build_session(args.master) if args.master else
                                                SparkSession.builder.getOrCreate())
    job(spark, args.data_dir, **params).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
