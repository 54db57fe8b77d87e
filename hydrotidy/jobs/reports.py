"""Report jobs: data quality, coverage and training eligibility of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrotidy.plans import reports as R
from hydrotidy.plans import summaries
from hydrotidy.sources.tables import Tables


def dataset_state(spark: SparkSession, root: str) -> DataFrame:
    """State each station file belongs to."""
    return R.dataset_state(Tables(spark, root).feed_rows)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells and missing rainfall per station file."""
    t = Tables(spark, root)
    return R.null_profile(t.feed_files, t.feed_rows)


def extents(spark: SparkSession, root: str) -> DataFrame:
    """Time and coordinate ranges per station file."""
    return R.extents(Tables(spark, root).feed_rows)


def count_stations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stations per station file."""
    return R.count_stations(Tables(spark, root).feed_rows)


def count_extreme_events(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-rain readings per rainfall file."""
    t = Tables(spark, root)
    return R.count_extreme_events(t.feed_files, t.feed_rows)


def check_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Whether every line of a station file has usable coordinates."""
    t = Tables(spark, root)
    return R.check_coordinates(t.feed_files, t.feed_rows)


def station_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw station names over all rainfall files."""
    t = Tables(spark, root)
    return R.station_universe(t.feed_files, t.feed_rows)


def corpus_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Whether the rainfall corpus is large enough to train on."""
    t = Tables(spark, root)
    return R.corpus_verdict(t.feed_files, t.feed_rows)


def lookup_state_code(spark: SparkSession, root: str) -> DataFrame:
    """Official state code of each rainfall file's state."""
    t = Tables(spark, root)
    return R.lookup_state_code(t.feed_files, t.feed_rows, t.state_list)


def states_present(spark: SparkSession, root: str) -> DataFrame:
    """Official states named by at least one rainfall file."""
    t = Tables(spark, root)
    return R.states_present(t.feed_files, t.feed_rows, t.state_list)


def states_missing(spark: SparkSession, root: str) -> DataFrame:
    """Official states named by no rainfall file."""
    t = Tables(spark, root)
    return R.states_missing(t.feed_files, t.feed_rows, t.state_list)


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Expected rainfall files per state and whether they hold data."""
    t = Tables(spark, root)
    return R.coverage_matrix(t.state_list, t.expected_feeds, t.feed_files, t.feed_rows)


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """States and territories with at least one available rainfall file."""
    t = Tables(spark, root)
    return R.coverage_summary(t.state_list, t.expected_feeds, t.feed_files, t.feed_rows)


def rainfall_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage matrix with a stable report position."""
    t = Tables(spark, root)
    return R.rainfall_coverage(t.state_list, t.expected_feeds, t.feed_files, t.feed_rows)


def eligibility_status(spark: SparkSession, root: str) -> DataFrame:
    """Training eligibility per rainfall file."""
    t = Tables(spark, root)
    return R.eligibility_status(t.feed_files, t.feed_rows)


def format_report_fields(spark: SparkSession, root: str) -> DataFrame:
    """Size, missing share and date span as report text."""
    t = Tables(spark, root)
    return R.format_report_fields(t.feed_files, t.feed_rows)


def order_report(spark: SparkSession, root: str) -> DataFrame:
    """Stable report order by file name."""
    return R.order_report(Tables(spark, root).feed_files)


def profile_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Profile row per raw rainfall file."""
    t = Tables(spark, root)
    return R.profile_feeds(t.feed_files, t.feed_rows, t.state_list)


def assess_training_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Eligibility per rainfall file with state, events and date span."""
    t = Tables(spark, root)
    return R.assess_training_eligibility(t.feed_files, t.feed_rows)


def rain_and_river_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each basin's daily rainfall beside the rise of its rivers."""
    t = Tables(spark, root)
    return summaries.rain_and_river_by_day(t.feed_files, t.feed_rows)


def water_presence_by_survey(spark: SparkSession, root: str) -> DataFrame:
    """Water bodies with and without water, per state, phase and survey month."""
    t = Tables(spark, root)
    return summaries.water_presence_by_survey(t.feed_files, t.gis_features)


def nearest_dam(spark: SparkSession, root: str) -> DataFrame:
    """Every river gauge with its nearest dam."""
    t = Tables(spark, root)
    return summaries.nearest_dam(t.feed_files, t.feed_rows, t.gis_features)
