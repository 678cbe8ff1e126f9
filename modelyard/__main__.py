"""Command-line entry point: ``python -m modelyard JOB --input-dir FOLDER --output-dir FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from modelyard.plans.bookings import job as bookings
from modelyard.plans.bookings.ingest import load_booking_files
from modelyard.plans.curves import job as curves
from modelyard.plans.futures import job as futures
from modelyard.plans.gas import job as gas
from modelyard.plans.gas.quote_store import merge_deliveries
from modelyard.plans.housing import job as housing
from modelyard.plans.sensors import job as sensors
from modelyard.plans.sensors.shards import load_shards
from modelyard.plans.tracks import job as tracks
from modelyard.plans.tracks.points import load_track_files
from modelyard.session import build_session
from modelyard.streaming.candles import load_candle_files, maintain_hourly_candles
from modelyard.streaming.listings import rate_arriving_listings
from modelyard.streaming.segments import score_arriving_segments
from modelyard.streaming.sessions import maintain_session_stats

JOBS = {
    "load-booking-files": load_booking_files,
    "build-user-features": bookings.run_feature_job,
    "rank-destinations": bookings.run_ranking_job,
    "select-destination-features": bookings.run_selection_job,
    "train-destination-model": bookings.run_training_job,
    "score-new-users": bookings.run_scoring_job,
    "stream-session-stats": maintain_session_stats,
    "load-segment-shards": load_shards,
    "validate-segments": sensors.run_validation_job,
    "classify-modes": sensors.run_classification_job,
    "tune-mode-classifier": sensors.run_tuning_job,
    "train-mode-model": sensors.run_training_job,
    "stream-mode-scores": score_arriving_segments,
    "merge-quotes": merge_deliveries,
    "value-supply-contracts": gas.run_valuation_job,
    "offtake-envelope": gas.run_offtake_job,
    "extrapolate-curves": curves.run_extrapolation_job,
    "load-candle-files": load_candle_files,
    "search-cointegration": futures.run_search_job,
    "stream-hourly-candles": maintain_hourly_candles,
    "value-listings": housing.run_valuation_job,
    "tune-linear-price-models": housing.run_linear_tuning_job,
    "tune-boosted-price-model": housing.run_boosted_tuning_job,
    "value-listings-with-tuned-model": housing.run_tuned_valuation_job,
    "rate-listings": housing.run_rating_job,
    "fit-comparables": housing.run_comparables_job,
    "stream-listing-ratings": rate_arriving_listings,
    "load-track-files": load_track_files,
    "compare-tracks": tracks.run_comparison_job,
    "match-tracks": tracks.run_matching_job,
}

# CLI value parsers by type annotation. Job parameters of other types are not exposed and keep their defaults.
ARGUMENT_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter of a supported type."""
    parser = argparse.ArgumentParser(prog="modelyard")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        for param in inspect.signature(job).parameters.values():
            if param.annotation in ARGUMENT_TYPES:
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=ARGUMENT_TYPES[param.annotation],
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {str(param.default)!r}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the session configured by ``spark-submit``, falling back to a local session."""
    args = vars(build_parser().parse_args(argv))
    job_name = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    JOBS[job_name](build_session(f"modelyard {job_name}"), **args)


if __name__ == "__main__":
    main()
