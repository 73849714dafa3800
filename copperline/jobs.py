"""Runnable jobs: each takes a SparkSession and the folder holding the archive tables.

Every job reads the archive tables from `data_dir` (`archive_files`, `street_rows`,
`outcome_rows`, `search_rows`, `run_log`, one Parquet file each), builds what it
needs in a warehouse under the session's shared folder, and returns its result as
a DataFrame. Nothing is collected except one-row scalars such as the
latest year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copperline.plans import approx, areas, audits, chance, dashboards, ingest, monthly, outcomes, quality, refresh, report, runlog, seasons, trends
from copperline.operators.joins import scalar
from copperline.plans.marts_by_month import MonthlyMarts
from copperline.plans.models import CrimeModels
from copperline.plans.monthly import published
from copperline.plans.record_history import RecordHistory
from copperline.sources.tables import fingerprint, read_archive, read_run_log
from copperline.streaming.incremental import IncrementalLoad
from copperline.warehouse import Warehouse, use_utc


_BUILT: dict[tuple, CrimeModels] = {}


def models(spark: SparkSession, data_dir: str, fresh: bool = False) -> CrimeModels:
    """The archive in `data_dir` replayed into a warehouse under the session's shared folder.

    Models are built at most once per session and set of input files: every job of
    a session reads the same materialised raw tables, facts and marts, as reports
    read the marts of the last build. A changed input file, or `fresh=True`, starts
    a new warehouse.
    """
    key = (spark.sparkContext.applicationId, data_dir, fingerprint(spark, data_dir))
    if fresh or key not in _BUILT:
        _BUILT[key] = CrimeModels(spark, read_archive(spark, data_dir), Warehouse.fresh(spark))
    use_utc(spark)
    return _BUILT[key]


# ---- archive and load --------------------------------------------------------------
def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive member classified by snapshot, folder month, dataset and force."""
    return ingest.archive_manifest(read_archive(spark, data_dir).files)


def trailing_months(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Folder months of each snapshot and whether they fall in the 38-month reload window."""
    return ingest.trailing_months(read_archive(spark, data_dir).files, as_of)


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member files whose header is not the standard list of names in the standard order."""
    return ingest.header_check(ingest.classify_members(read_archive(spark, data_dir).files))


def raw_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line that breaks a raw-table column rule, with the rule broken."""
    return ingest.raw_contract_violations(read_archive(spark, data_dir))


def month_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and window month: whether the month can load, and why not."""
    return models(spark, data_dir).verdicts


def load_street_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crimes after loading every snapshot in publication order."""
    return models(spark, data_dir).raw_crimes


def load_outcome_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw outcomes after loading every snapshot in publication order."""
    return models(spark, data_dir).raw_outcomes


def load_search_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stop-and-search rows after loading every snapshot in publication order."""
    return models(spark, data_dir).raw_searches


# ---- facts and marts ---------------------------------------------------------------
def fct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime fact table: every raw crime row with its month typed as a date."""
    return models(spark, data_dir).fct_crimes


def fct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome fact table: every raw outcome row with its month typed as a date."""
    return models(spark, data_dir).fct_outcomes


def fct_stop_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search fact table: folder month as a date, UTC date and time, typed flags."""
    return models(spark, data_dir).fct_stop_and_search


def crimes_by_area_force_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes per month, area, force and crime type."""
    return models(spark, data_dir).area_force_month_type


def crimes_by_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """National crimes per month and crime type."""
    return models(spark, data_dir).month_type


def force_share_by_month_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each force's share of the national crimes per month and crime type."""
    return models(spark, data_dir).force_share


def crimes_by_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crimes and mean coordinate per area and month."""
    return models(spark, data_dir).area_month


def area_month_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-year area-months against the same month a year earlier."""
    return models(spark, data_dir).area_month_vs_prior


def area_ytd_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year to date per area against the same months a year earlier."""
    return models(spark, data_dir).area_ytd


# ---- report ------------------------------------------------------------------------
def change_map_rows(spark: SparkSession, data_dir: str, min_baseline: int = report.MIN_BASELINE) -> DataFrame:
    """Map rows: year-to-date change per area with enough prior-year crimes."""
    return report.change_map_rows(models(spark, data_dir).area_ytd, min_baseline)


def report_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas mapped, with fewer and with more crimes, and the comparison period."""
    return report.report_headlines(report.change_map_rows(models(spark, data_dir).area_ytd))


def report_figures_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three headline figures as display text."""
    return report.report_figures_text(report_headlines(spark, data_dir))


def coverage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime records mapped, structurally unmappable, or missing their area code."""
    return report.coverage_split(models(spark, data_dir).fct_crimes)


def area_biggest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten areas with the largest year-to-date rise and the ten with the largest fall."""
    return report.area_biggest_changes(report.change_map_rows(models(spark, data_dir).area_ytd))


# ---- audits ------------------------------------------------------------------------
def outcome_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force and month: street and outcome records and how many outcome ids are in street."""
    m = models(spark, data_dir)
    return audits.outcome_overlap(m.fct_crimes, m.fct_outcomes)


def orphan_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome records whose crime id matches no held crime, per force and month."""
    m = models(spark, data_dir)
    return audits.orphan_outcomes(m.fct_outcomes, m.fct_crimes)


def missing_area_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force: records without an area code and whether the gap is structural."""
    return audits.missing_area_by_force(models(spark, data_dir).fct_crimes)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts for every column of the crime facts, with zeroed coordinates."""
    return audits.null_profile(models(spark, data_dir).fct_crimes)


def force_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the reporting force differs from the owning force."""
    return audits.force_agreement(models(spark, data_dir).fct_crimes)


def duplicate_crime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime ids on more than one crime record, with how far the copies agree."""
    return audits.duplicate_crime_ids(models(spark, data_dir).fct_crimes)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded crimes whose own month differs from their folder month."""
    return audits.late_rows(models(spark, data_dir).raw_crimes)


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How months republished in the latest snapshot changed against the previous one."""
    m = models(spark, data_dir)
    return audits.snapshot_revisions(m.archive.files, m.members, m.archive.street)


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which datasets each force supplied per snapshot and month, with line counts."""
    m = models(spark, data_dir)
    a = m.archive
    return audits.archive_completeness(
        m.members, audits.member_line_counts(a.street, a.outcomes, a.searches)
    )


def search_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches whose UTC date falls outside their folder month."""
    return audits.search_date_drift(models(spark, data_dir).fct_stop_and_search)


def last_outcome_mix_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of crime records' latest status per force."""
    return audits.last_outcome_mix_by_force(models(spark, data_dir).fct_crimes)


# ---- dashboards --------------------------------------------------------------------
def cumulative_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per month with a running total restarting each year."""
    return dashboards.cumulative_searches(models(spark, data_dir).fct_stop_and_search)


def search_ytd_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date searches against the same months a year earlier."""
    return dashboards.search_ytd_card(models(spark, data_dir).fct_stop_and_search)


def force_ytd_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date crimes per force against the same months a year earlier."""
    return dashboards.force_ytd_card(models(spark, data_dir).area_force_month_type)


def outcome_by_legislation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search outcomes by legislation, every seen pair, empty cells as zero."""
    return dashboards.outcome_by_legislation(models(spark, data_dir).fct_stop_and_search)


def searches_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches in 24 hourly UTC buckets."""
    return dashboards.searches_by_hour(models(spark, data_dir).fct_stop_and_search)


def leading_types_by_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three crime types per force and month."""
    return dashboards.leading_types_by_month(models(spark, data_dir).area_force_month_type, k)


def category_breakdown_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time crimes and share per crime type nationally."""
    return dashboards.category_breakdown_national(models(spark, data_dir).area_force_month_type)


def category_breakdown_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time crimes and share per crime type within each force."""
    return dashboards.category_breakdown_by_force(models(spark, data_dir).area_force_month_type)


def crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly crimes per force with a least-squares trend line."""
    return dashboards.crime_trend(models(spark, data_dir).area_force_month_type)


def crime_forecast(spark: SparkSession, data_dir: str, horizon: int = 6, z: float = 1.96) -> DataFrame:
    """Six-month straight-line forecast per force with a 95% prediction band."""
    return dashboards.crime_forecast(models(spark, data_dir).area_force_month_type, horizon, z)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five crime types with the most crimes."""
    return dashboards.top_categories(models(spark, data_dir).month_type)


def top_areas_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each force's ten areas with the most crimes in the latest year."""
    return dashboards.top_areas_by_force(models(spark, data_dir).fct_crimes)


def area_type_share_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime-type mix per area for the latest year."""
    return dashboards.area_type_share_ytd(models(spark, data_dir).area_force_month_type)


def force_month_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force and month: crimes, last year's, change and national share."""
    return dashboards.force_month_dashboard(models(spark, data_dir).area_force_month_type)


def type_month_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """National crimes per type and month against a year earlier."""
    return dashboards.type_month_vs_prior_year(models(spark, data_dir).month_type)


def map_point_hotspots(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The map points with the most crime records."""
    return dashboards.map_point_hotspots(models(spark, data_dir).fct_crimes, k)


def search_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and arrest share by age range, gender and officer-defined ethnicity."""
    return dashboards.search_demographics(models(spark, data_dir).fct_stop_and_search)


def ethnicity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-defined ethnic group against officer-defined ethnicity."""
    return dashboards.ethnicity_agreement(models(spark, data_dir).fct_stop_and_search)


def search_find_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of searches whose outcome was linked to the object sought."""
    return dashboards.search_find_rate(models(spark, data_dir).fct_stop_and_search)


def searches_by_force_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded searches per force (from the file name) and folder month."""
    m = models(spark, data_dir)
    return dashboards.searches_by_force_month(m.raw_searches, m.members, m.loaded_files)


# ---- outcomes ----------------------------------------------------------------------
def outcome_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months from the crime's first month to each outcome, per force and outcome type."""
    m = models(spark, data_dir)
    return outcomes.outcome_lag(m.fct_outcomes, m.fct_crimes)


def latest_outcome_per_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome history per crime id: updates, first and latest month, latest types."""
    return outcomes.latest_outcome_per_crime(models(spark, data_dir).fct_outcomes)


def outcome_type_mix_by_force_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of outcome types per force and month."""
    return outcomes.outcome_type_mix_by_force_month(models(spark, data_dir).fct_outcomes)


# ---- approximate measures ----------------------------------------------------------
def approx_distinct_ids_by_force_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crime ids per force and month."""
    return approx.approx_distinct_ids_by_force_month(models(spark, data_dir).fct_crimes)


def approx_area_month_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of monthly crimes per area, per force."""
    return approx.approx_area_month_quantiles(models(spark, data_dir).area_force_month_type)


def approx_hotspot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points holding at least 0.1% of located crime records."""
    return approx.approx_hotspot_points(models(spark, data_dir).fct_crimes)


def shared_ids_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated crimes of each month that appear in each month's outcomes, from stored summaries."""
    m = models(spark, data_dir)
    crimes = m.warehouse.write(approx.id_summaries(m.fct_crimes), "crime_id_summaries")
    outcomes = m.warehouse.write(approx.id_summaries(m.fct_outcomes), "outcome_id_summaries")
    return approx.shared_ids_between_months(crimes, outcomes)


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of months in which each force's crimes follow one straight line."""
    return trends.trend_breaks(models(spark, data_dir).area_force_month_type)


# ---- run log -----------------------------------------------------------------------
def latest_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest successful load run."""
    use_utc(spark)
    return runlog.latest_success(read_run_log(spark, data_dir))


def newest_publication(spark: SparkSession, data_dir: str) -> date | None:
    """The publication date of the newest snapshot in the archive."""
    return scalar(read_archive(spark, data_dir).files, F.max("snapshot"))


def needs_refresh(spark: SparkSession, data_dir: str, publication_date: date | None = None) -> DataFrame:
    """Whether a publication date (default: the archive's newest) must be loaded."""
    use_utc(spark)
    publication_date = publication_date or newest_publication(spark, data_dir)
    return runlog.needs_refresh(read_run_log(spark, data_dir), publication_date)


def refresh_run_log(spark: SparkSession, data_dir: str, publication_date: date | None = None) -> DataFrame:
    """The run-log row that a refresh for the publication date (default: the newest) appends.

    The refresh is run, into new raw tables and with the given log as its history.
    """
    publication_date = publication_date or newest_publication(spark, data_dir)
    store = refresh.RawStore(spark, Warehouse.fresh(spark, "refresh"))
    history = read_run_log(spark, data_dir)
    run = refresh.refresh(spark, read_archive(spark, data_dir), store, publication_date, history)
    return store.run_log(history).where(F.col("id") == F.lit(run.run_id))


# ---- quality -----------------------------------------------------------------------
def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared data-quality assertions on the fact table and marts."""
    return quality.mart_checks(models(spark, data_dir))


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts and marts in order with checks; dependents of failed checks are skipped."""
    return quality.build_marts(models(spark, data_dir, fresh=True))


# ---- monthly refresh ---------------------------------------------------------------
def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every snapshot in publication order, starting from empty tables and log.

    Returns what each folder month holds afterwards in the three raw tables and the
    snapshot whose replacement it kept.
    """
    archive = read_archive(spark, data_dir)
    store = refresh.RawStore(spark, Warehouse.fresh(spark, "refresh"))
    refresh.replay(spark, archive, store)
    return refresh.month_holdings(store)


def incremental_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crimes after reading the archive tables as streams until they end."""
    warehouse = Warehouse.fresh(spark, "stream")
    loader = IncrementalLoad(spark, data_dir, warehouse, warehouse.path("checkpoints"))
    loader.run_available()
    loader.finish()
    return loader.raw_crimes()


def load_crimes_from_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw crimes after the archive's snapshots and then the published zips, with each row's publication."""
    return refresh.published_rows(published(spark, data_dir)[0], "street")


def zip_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log rows of the refreshes from the published zips, with the months that failed."""
    store, runs = published(spark, data_dir)
    ids = [run.run_id for run in runs if run.run_id is not None]
    return runlog.with_failed_months(store.run_log().where(F.col("id").isin(ids)))


def marts_by_changed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly marts, brought up to date after each published zip, summed up per month."""
    store, runs = published(spark, data_dir)
    loads = [run.load_id for run in runs if run.load_id is not None]
    marts = MonthlyMarts(store, Warehouse.fresh(spark, "marts"))
    marts.update(first_load=min(loads, default=None))
    return marts.summary()


def crime_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each crime's record read after every load of the archive and of the published zips."""
    history = RecordHistory(published(spark, data_dir)[0])
    history.update()
    return history.table()


def refresh_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's map data after loading the published zips and building the marts from the store."""
    return monthly.report_from_store(spark, published(spark, data_dir)[0]).map_rows


def area_changes_beyond_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose yearly change is more than chance and the national trend explain."""
    return chance.area_changes_beyond_chance(models(spark, data_dir).area_month_vs_prior)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecast per force that follows the seasons, with its past error beside the straight line's."""
    return seasons.seasonal_forecast(models(spark, data_dir).area_force_month_type)


def area_rolling_three_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month rolling crimes per mapped area and crime type."""
    return dashboards.area_rolling_three_months(models(spark, data_dir).area_force_month_type)


def crime_outcome_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per force and crime month: the share of crime ids that have received any outcome."""
    m = models(spark, data_dir)
    return outcomes.crime_outcome_coverage(m.fct_crimes, m.fct_outcomes)


def force_resolution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each force's monthly crimes that led to a charge or a court result."""
    return outcomes.force_resolution_rate(models(spark, data_dir).fct_crimes)


def outcome_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crime's status changes in order, and how long each status lasted."""
    m = models(spark, data_dir)
    return outcomes.outcome_status_changes(m.fct_outcomes, m.fct_crimes)


def outcome_waiting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long crimes wait for their first outcome, per force and crime type."""
    m = models(spark, data_dir)
    return outcomes.outcome_waiting_times(m.fct_crimes, m.fct_outcomes)


def recover_missing_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime records without a neighbourhood code, with the code known for their map point."""
    return areas.recover_missing_areas(models(spark, data_dir).fct_crimes)


def search_rate_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-and-searches and crimes side by side per neighbourhood."""
    m = models(spark, data_dir)
    return areas.search_rate_by_area(m.fct_stop_and_search, m.fct_crimes)


def nearest_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points without a neighbourhood code, with the code of the nearest point that has one."""
    m = models(spark, data_dir)
    return areas.nearest_area_codes(m.fct_crimes, m.fct_stop_and_search)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy map points that lie close together, joined into hotspots."""
    return areas.hotspot_clusters(models(spark, data_dir).fct_crimes)
