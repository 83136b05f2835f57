"""Run one query from the command line.

    spark-submit --py-files railpulse.zip railpulse/__main__.py line_delay_summary /data/tables --out /data/out
    python -m railpulse system_kpis /data/tables --show 20 --master "local[8]"
    python -m railpulse station_trips /data/tables --set station=ALDR

``--set`` gives a query's own parameters, as its function names them; a list is
written with commas.  Without ``--out`` the first rows are printed; with it the result is written
as Parquet (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from railpulse.plans import queries
from railpulse.session import build_session


def available() -> list[str]:
    """Names of the query functions of ``(spark, tables_dir)`` and parameters with defaults."""
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == queries.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def parameters(query: str, settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as arguments of a query, each in the type of its default."""
    known = inspect.signature(getattr(queries, query)).parameters
    found: dict[str, object] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in list(known)[2:]:
            raise ValueError(f"{query} has no parameter {name!r}; it has {list(known)[2:]}")
        kind = type(known[name].default)
        found[name] = tuple(value.split(",")) if kind is tuple else kind(value)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railpulse", description="Run a railpulse query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("tables_dir", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query")
    parser.add_argument("--master", help="Spark master, when not launched by spark-submit")
    args = parser.parse_args(argv)
    given = parameters(args.query, args.set)
    spark = build_session(master=args.master)
    result = getattr(queries, args.query)(spark, args.tables_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
