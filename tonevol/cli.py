"""Run a job on a folder of input tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tonevol.functions.times import TIME_FORMATS
from tonevol.jobs import JOBS
from tonevol.operators.boosting import STUDY_BOOSTING, Boosting
from tonevol.operators.special_cases import CompleteToneScorer
from tonevol.plans.build import OPTIONAL_SOURCES
from tonevol.plans.inputs import STUDY_OPTIONS, FeedOptions
from tonevol.runtime import create_session
from tonevol.settings import BENCHMARK, STUDY_PERIOD, Period
from tonevol.sources.panel_files import write_table
from tonevol.streaming.runner import AVAILABLE_NOW, Pace

_LEXICON_FILE_OPTION = {
    "--lexicon-file": {"help": "tab-separated word list to merge over the lexicon"}
}
_TIME_FORMATS_OPTION = {
    "nargs": "*",
    "choices": TIME_FORMATS,
    "help": "forms of post times besides ISO 8601",
}

# Maps each configurable job parameter to its CLI options and their argparse settings.
_OPTIONS = {
    "output_dir": {
        "--output": {"help": "folder for the job's files, tables or stream state"}
    },
    "model_dir": {
        "--models": {"help": "folder in which trained models are kept and reused"}
    },
    "delivery": {"--delivery": {"help": "name that identifies the delivery"}},
    "tickers": {
        "--tickers": {"nargs": "+", "help": "tickers to include (default: all)"}
    },
    "benchmark": {
        "--benchmark": {
            "default": BENCHMARK,
            "help": "ticker that stands for the market",
        }
    },
    "lexicon_file": _LEXICON_FILE_OPTION,
    "time_forms": {
        "--time-forms": {**_TIME_FORMATS_OPTION, "default": tuple(TIME_FORMATS)}
    },
    "fmt": {
        "--format": {
            "choices": ("csv", "parquet"),
            "default": "csv",
            "help": "of the panel",
        }
    },
    "period": {
        "--start": {
            "type": date.fromisoformat,
            "default": STUDY_PERIOD.start,
            "help": "first day",
        },
        "--end": {
            "type": date.fromisoformat,
            "default": STUDY_PERIOD.end,
            "help": "day after the last",
        },
    },
    "options": {
        "--without": {
            "nargs": "+",
            "choices": OPTIONAL_SOURCES,
            "default": (),
            "help": "sources to skip",
        },
        "--special-cases": {
            "action": "store_const",
            "const": CompleteToneScorer,
            "default": STUDY_OPTIONS.rules,
            "help": "also score idioms, emoji and multi-word modifiers",
        },
        "--max-fill-days": {
            "type": int,
            "help": "longest gap to carry tone over (default: any)",
        },
        **_LEXICON_FILE_OPTION,
        "--time-forms": {**_TIME_FORMATS_OPTION, "default": ()},
        "--chain-trends": {
            "action": "store_true",
            "help": "put all years of search interest on one scale",
        },
    },
    "boosting": {
        "--trees": {
            "type": int,
            "default": STUDY_BOOSTING.trees,
            "help": "trees per model",
        }
    },
    "pace": {
        "--files-per-batch": {"type": int, "default": AVAILABLE_NOW.files_per_batch},
        "--interval": {
            "help": "keep running, with a batch this often, such as '5 minutes'"
        },
    },
}
# Parameters that take a config object. Option values are passed to its constructor in order.
_SETTINGS = {
    "period": Period,
    "options": FeedOptions,
    "boosting": Boosting,
    "pace": Pace,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonevol", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to DIR/JOB.parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            for option, settings in _OPTIONS.get(parameter.name, {}).items():
                subparser.add_argument(
                    option, required=parameter.default is parameter.empty, **settings
                )
    return parser


def _build_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    job_kwargs = {}
    for parameter in (
        _OPTIONS.keys() & inspect.signature(JOBS[args.job]).parameters.keys()
    ):
        values = [
            getattr(args, option[2:].replace("-", "_"))
            for option in _OPTIONS[parameter]
        ]
        job_kwargs[parameter] = (
            _SETTINGS[parameter](*values) if parameter in _SETTINGS else values[0]
        )
    return job_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line, then save its result or print the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tonevol").setLevel(logging.INFO)
    spark = create_session(f"tonevol {args.job}")
    result_df = JOBS[args.job](spark, args.data_dir, **_build_job_arguments(args))
    if args.save:
        write_table(result_df, args.save, args.job)
    else:
        result_df.show(truncate=40)
