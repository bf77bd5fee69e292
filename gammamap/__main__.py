"""Command line: run one analysis over a folder of tables and save its result.

    spark-submit --py-files gammamap.zip -m gammamap alarm_report s3a://bucket/tables s3a://bucket/out/alarms
    python -m gammamap top_detectors /data/tables /data/out/top --format csv

Analyses that are meant to be kept in a special form (text lines, tiles,
registry versions) use their own writer; everything else is saved as Parquet
or CSV.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from gammamap.plans import alarms, daily, geostat, heatmaps, ingest, interpolation, raster, registry, sampling, summary
from gammamap.session import build_session
from gammamap.streaming import jobs

MODULES = [alarms, daily, geostat, heatmaps, ingest, interpolation, raster, registry, sampling, summary, jobs]

WRITERS = {
    "alarm_report": alarms.write_alarm_report,
    "space_time_extract": summary.write_space_time_extract,
    "detector_heat_map": heatmaps.write_detector_heat_map,
    "detector_position_means": heatmaps.write_detector_position_means,
    "universal_kriging_map": interpolation.write_kriging_map,
    "raster_tiles": raster.write_density_tiles,
    "density_map": raster.write_density_tiles,
    "readings_store": ingest.build_store,
    "detector_registry_current": registry.upsert_registry,
    "detector_registry_history": registry.write_registry_history,
}


def analyses() -> dict:
    """Every public analysis function taking ``(spark, root)`` and returning a table."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__ or fn in WRITERS.values():
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [q.name for q in params]
            rest_optional = all(q.default is not inspect.Parameter.empty for q in params[2:])
            one_table = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if names[:2] == ["spark", "root"] and rest_optional and one_table:
                found[name] = fn
    return found


def main(argv=None) -> None:
    """Parse the command line, run the analysis and save it."""
    known = analyses()
    p = argparse.ArgumentParser(prog="gammamap", description=__doc__.splitlines()[0])
    p.add_argument("analysis", choices=sorted(known))
    p.add_argument("root", help="folder holding <table>.parquet")
    p.add_argument("out", help="output folder, a new one")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--master", default=None, help="Spark master, for runs outside spark-submit")
    args = p.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=8 if args.master else None)
    if args.analysis in WRITERS and args.format == "parquet":
        WRITERS[args.analysis](spark, args.root, args.out)
        return
    df = known[args.analysis](spark, args.root)
    df.write.format(args.format).option("header", "true").save(args.out)


if __name__ == "__main__":
    main()
