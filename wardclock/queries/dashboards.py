"""Queries for the dashboard, the preview page and the BI report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardclock.jobs import exports
from wardclock.plans import staging, star
from wardclock.reports import bi, dashboard, preview
from wardclock.reports.selection import ALL_REGIONS
from wardclock.sources.tables import Tables
from wardclock.sources.warehouse import Warehouse


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard's three KPIs for every selectable region and month."""
    return dashboard.kpis(Tables(spark, folder).published_mart)


def dashboard_kpi_text(spark: SparkSession, folder: str) -> DataFrame:
    """Format the KPI card values as display text."""
    return dashboard.kpi_text(Tables(spark, folder).published_mart)


def dashboard_wait_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard's physician wait time trend, overall and per region."""
    return dashboard.wait_trend(Tables(spark, folder).published_mart)


def dashboard_hospital_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hospitals by wait for each month, overall and within their region, for the dashboard's bar chart."""
    return dashboard.hospital_ranking(Tables(spark, folder).published_mart)


def dashboard_detail_table(
    spark: SparkSession,
    folder: str,
    region: str = ALL_REGIONS,
    period_date: date | None = None,
) -> DataFrame:
    """Return the dashboard's detail table for a region and date, defaulting to all regions and the latest date."""
    return dashboard.detail_table(
        Tables(spark, folder).published_mart, region, period_date
    )


def dashboard_slicers(spark: SparkSession, folder: str) -> DataFrame:
    """List the options and defaults for the dashboard's region and month slicers."""
    return dashboard.slicers(Tables(spark, folder).published_mart)


def preview_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the preview page's cards, trend, longest waits and region breakdown, and return the cards."""
    warehouse = Warehouse.temporary(spark)
    with warehouse.update() as update:
        exports.store_preview(update, Tables(spark, folder).published_mart)
    return warehouse.read(exports.PREVIEW_CARDS)


def longest_waits_top12(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve longest waits in the latest period, for the preview's bar chart."""
    return preview.longest_waits(Tables(spark, folder).published_mart)


def region_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compare regions in the latest period, for the preview page."""
    return preview.region_breakdown(Tables(spark, folder).published_mart)


def bi_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four BI measures for every filter context of region, peer group and year."""
    return bi.measure_cube(Tables(spark, folder).published_mart)


def wait_by_hospital(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hospitals by volume-weighted wait, longest first, for the BI bar chart."""
    return bi.wait_by_hospital(Tables(spark, folder).published_mart)


def wait_trend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volume-weighted wait per region and period, for the BI line chart."""
    return bi.wait_trend_by_region(Tables(spark, folder).published_mart)


def admitted_stay_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hospital's admitted length of stay in the latest period with the target, for the BI matrix."""
    return bi.admitted_stay_matrix(Tables(spark, folder).published_mart)


def kpi_definition_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute two KPIs under both the dashboard and BI definitions, to reconcile the reports."""
    return bi.definition_gaps(Tables(spark, folder).published_mart)


def over_target_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each indicator's over-target rate by year and region, with subtotals."""
    tables = Tables(spark, folder)
    best = star.select_best_submissions(
        staging.submissions(tables.export_to_clean, tables.aliases)
    )
    return bi.over_target_rollup(best, tables.labels)


def drill_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's fact rows for the twelve hospitals with the longest physician waits."""
    tables = Tables(spark, folder)
    return bi.drill_through(tables.export_to_clean, tables.aliases, tables.labels)
