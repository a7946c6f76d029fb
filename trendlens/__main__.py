"""Run one job from the command line.

    python -m trendlens trending_ngrams /data/logs --as-of 2026-11-16T00:00:00Z --ngrams 3
    python -m trendlens publish_trends_digest --catalog shop.logs --target shop.trends --top-k 100
    python -m trendlens resend_trends_digest --target shop.trends --display 5
    python -m trendlens daily_search_funnel /data/logs --output /data/reports/funnel

The sources are a folder or a schema of Spark's catalog. Without --output the first rows are
printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from trendlens.plans import jobs
from trendlens.session import build_session
from trendlens.sources.store import TARGET_CONF
from trendlens.sources.tables import CatalogTables

#: Options that set a parameter of the trend run.
RUN_OPTIONS = {"ngrams": "ngrams_n", "lookback_hours": "lookback_hours", "top_k": "top_k", "display": "top_k_display"}


def runnable_jobs() -> dict[str, inspect.Signature]:
    """The jobs by name. Each takes a session and the sources, or a session and the run parameters."""
    own = {n: inspect.signature(f) for n, f in vars(jobs).items() if inspect.isfunction(f) and not n.startswith("_")}
    return {n: s for n, s in own.items() if list(s.parameters)[:2] in (["spark", "source_dir"], ["spark", "cfg"])}


def main(argv: list[str] | None = None) -> None:
    known = runnable_jobs()
    parser = argparse.ArgumentParser(prog="trendlens")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("source_dir", nargs="?", help="folder with the five tables")
    parser.add_argument("--catalog", help="catalog schema with the five tables, instead of a folder")
    parser.add_argument("--table", action="append", default=[], metavar="SOURCE=TABLE", help="catalog table of a source that is called otherwise")
    parser.add_argument("--target", help="catalog schema for stored trend tables")
    parser.add_argument("--as-of", dest="as_of", help="run instant; now by default")
    parser.add_argument("--ngrams", type=int, help="words in a phrase")
    parser.add_argument("--lookback-hours", type=int, help="search window")
    parser.add_argument("--top-k", type=int, help="phrases stored")
    parser.add_argument("--display", type=int, help="phrases in the digest")
    parser.add_argument("--output")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    parameters = known[args.job].parameters
    given = {field: value for option, field in RUN_OPTIONS.items() if (value := getattr(args, option)) is not None}
    if given and "cfg" not in parameters:
        parser.error(f"{args.job} has fixed run parameters")
    if args.as_of and "as_of" not in parameters:
        parser.error(f"{args.job} has no run instant")
    values: dict[str, object] = {}
    if "source_dir" in parameters:
        if bool(args.source_dir) == bool(args.catalog):
            parser.error("name the sources by a folder or by --catalog")
        tables = tuple(tuple(pair.split("=", 1)) for pair in args.table)
        values["source_dir"] = CatalogTables(args.catalog, tables) if args.catalog else args.source_dir
    if args.as_of:
        values["as_of"] = args.as_of
    if given:
        values["cfg"] = parameters["cfg"].default.with_(**given)

    spark = build_session(master=args.master)
    if args.target:
        spark.conf.set(TARGET_CONF, args.target)
    result = getattr(jobs, args.job)(spark, **values)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
