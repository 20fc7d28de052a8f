"""Run one stage of the bus service analysis. Stages share their outputs through a workspace folder."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from buscadence.jobs import whole_run
from buscadence.jobs.evaluate import evaluate
from buscadence.jobs.predict import predict
from buscadence.jobs.publish import publish_bands, publish_dictionary
from buscadence.jobs.report import write_report
from buscadence.jobs.train import read_band_table, train
from buscadence.jobs.workspace import Workspace
from buscadence.ml.algorithms import ALGORITHMS
from buscadence.runtime import build_session
from buscadence.settings import Settings
from buscadence.sources.archives import stream_archives
from buscadence.sources.bands import stream_proposals
from buscadence.sources.corridors import read_corridor_stops
from buscadence.sources.files import BYTES_PER_BATCH
from buscadence.sources.snapshots import stream_polls
from buscadence.streaming import fleet
from buscadence.streaming.proposals import score_proposal_stream
from buscadence.streaming.service_table import follow_editions

log = logging.getLogger("buscadence")

_CLI_OPTIONS = {
    "timetables": {"help": "folder of gtfs_<member>.parquet tables"},
    "archives": {
        "help": "folder of <feed_id>.zip files, or a .parquet table of downloads"
    },
    "corridors": {
        "help": "folder with the corridors and their stops, as JSON or Parquet"
    },
    "polls": {
        "help": "folder of fleet snapshots per feed, or a .parquet table of polls"
    },
    "table": {"help": "band table to read instead of the workspace's service table"},
    "input": {"help": "the bands of planned routes"},
    "output": {
        "help": "folder for the runs of predictions; by default the input's name plus _predicted"
    },
    "single-line": {
        "action": "store_true",
        "help": "no field of the CSV holds a line break, so it can be split",
    },
    "batch-mb": {
        "type": int,
        "help": "how many megabytes of polls a batch takes at most",
    },
    "compact": {
        "action": "store_true",
        "help": "afterwards, merge the deliveries of each day of the history",
    },
    "early-stopping": {
        "action": "store_true",
        "help": "stop boosting once held-back routes stop improving",
    },
    "radius-m": {
        "type": float,
        "help": "how near a corridor stop must be to count as the same stop",
    },
    "center": {
        "type": float,
        "nargs": 2,
        "metavar": ("LAT", "LON"),
        "help": "the city center",
    },
    "algorithm": {
        "choices": list(ALGORITHMS),
        "help": "the regressor to tune; boosting by default",
    },
    "grid": {
        "type": json.loads,
        "help": 'values to try for the algorithm, as JSON: {"alpha": [1, 10]}',
    },
    "seed": {"type": int, "help": "seed of the holdout, the trees and the shuffles"},
    "force": {"action": "store_true", "help": "stage again what is staged already"},
    "no-charts": {"action": "store_true", "help": "do not write chart data"},
    "saved-model": {
        "action": "store_true",
        "help": "evaluate the saved model instead of tuning a new one",
    },
}
_CITY = ["radius-m", "center"]
_TUNING = ["algorithm", "grid", "seed", "early-stopping"]

# Maps each stage name to (description, required options, optional options).
_STAGES = {
    "extract": (
        "stage the raw inputs",
        [],
        ["archives", "corridors", "polls", "force"],
    ),
    "transform": ("build the service table", [], ["timetables", *_CITY]),
    "train": ("tune and save the headway model", [], ["table", *_TUNING]),
    "evaluate": (
        "write metrics, importance and residuals",
        [],
        ["table", *_TUNING, "no-charts", "saved-model"],
    ),
    "all": (
        "extract, transform, train and evaluate",
        [],
        ["timetables", "archives", "corridors", *_CITY, *_TUNING],
    ),
    "predict": (
        "score a CSV of planned routes with the saved model",
        ["input"],
        ["output", "single-line"],
    ),
    "report": ("write the data of the service report", [], ["table", *_TUNING]),
    "publish": (
        "release the band table as gzip CSV with its dictionary",
        [],
        ["table"],
    ),
    "refresh": (
        "rebuild the feeds that newly landed editions change",
        ["archives"],
        ["corridors", *_CITY],
    ),
    "collect": (
        "append newly landed fleet snapshots to the history",
        ["polls"],
        ["batch-mb", "compact"],
    ),
    "monitor": (
        "update buses per minute, hour and corridor",
        ["polls"],
        ["corridors", "radius-m", "batch-mb"],
    ),
    "score": ("score newly landed Parquet files of planned routes", ["input"], []),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = _resolve_settings(args)
        _run(build_session(args.master), args, settings)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="buscadence", description=__doc__)
    parser.set_defaults(**{option.replace("-", "_"): None for option in _CLI_OPTIONS})
    subparsers = parser.add_subparsers(dest="stage", required=True)
    for name, (description, required, optional) in _STAGES.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder for the outputs of all stages"
        )
        subparser.add_argument(
            "--settings", help="TOML file that overrides the default settings"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_CLI_OPTIONS[option]
            )
    return parser.parse_args(argv)


def _resolve_settings(args: argparse.Namespace) -> Settings:
    """Resolve settings in order of precedence: CLI options, then the settings file, then the defaults."""
    settings = Settings.from_toml(args.settings) if args.settings else Settings()
    if args.radius_m is not None:
        settings = settings.with_city(corridor_radius_m=args.radius_m)
    if args.center is not None:
        settings = settings.with_city(
            center_lat=args.center[0], center_lon=args.center[1]
        )
    if args.algorithm is not None:
        settings = settings.with_training(algorithm=args.algorithm)
    if args.grid is not None:
        settings = settings.with_training(
            grids={settings.training.algorithm: args.grid}
        )
    if args.seed is not None:
        settings = settings.with_training(seed=args.seed)
    if args.early_stopping:
        settings = settings.with_training(early_stopping=True)
    return settings


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    workspace = Workspace(args.workspace)
    inputs = whole_run.Inputs(
        args.timetables, args.archives, args.corridors, args.polls
    )
    table_path = args.table or workspace.service_table
    match args.stage:
        case "extract":
            if inputs == whole_run.Inputs():
                raise ValueError(
                    "nothing to extract: give --archives, --corridors or --polls"
                )
            whole_run.extract(spark, inputs, workspace, args.force)
        case "transform":
            whole_run.transform(spark, inputs, workspace, settings)
        case "train":
            train(spark, table_path, workspace.model, settings)
        case "evaluate":
            charts = not args.no_charts
            retrain = not args.saved_model
            summary = evaluate(
                spark, table_path, workspace, settings, charts=charts, retrain=retrain
            )
            print(json.dumps(summary, indent=2, ensure_ascii=False))
        case "all":
            whole_run.run_all(spark, inputs, workspace, settings).show()
        case "predict":
            predict(
                spark,
                workspace.model,
                args.input,
                args.output,
                settings.features,
                args.single_line,
            )
        case "report":
            write_report(spark, table_path, workspace.report, settings).show(
                truncate=False
            )
        case "publish":
            bands = read_band_table(spark, table_path)
            publish_bands(bands, workspace.release)
            publish_dictionary(bands, workspace.release, settings.features)
        case "refresh":
            corridor_stops = (
                read_corridor_stops(spark, args.corridors) if args.corridors else None
            )
            follow_editions(
                stream_archives(spark, args.archives),
                corridor_stops,
                workspace.current,
                settings.city,
            )
        case "collect":
            fleet.collect_history(
                _read_poll_stream(spark, args), f"{workspace.fleet}/polls"
            )
            if args.compact:
                fleet.get_history_table(f"{workspace.fleet}/polls").compact(spark)
        case "monitor":
            _run_monitor(spark, args, settings, workspace.fleet)
        case "score":
            score_proposal_stream(
                stream_proposals(spark, args.input),
                workspace.model,
                workspace.proposals,
                settings.features,
            )


def _read_poll_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stream_polls(
        spark, args.polls, args.batch_mb * 2**20 if args.batch_mb else BYTES_PER_BATCH
    )


def _run_monitor(
    spark: SparkSession, args: argparse.Namespace, settings: Settings, folder: str
) -> None:
    polls = _read_poll_stream(spark, args)
    fleet.upsert_snapshots(polls, f"{folder}/minutes")
    fleet.track_hourly_fleet(polls, f"{folder}/hours")
    if args.corridors:
        corridor_stops = read_corridor_stops(spark, args.corridors)
        fleet.count_corridor_sightings(
            polls,
            corridor_stops,
            f"{folder}/corridors",
            settings.city.corridor_radius_m,
        )
