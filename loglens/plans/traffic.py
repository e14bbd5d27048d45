"""Traffic report jobs over the access log and the tracked-page allowlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import search
from loglens.operators import traffic as T
from loglens.session import use_wall_clock
from loglens.sinks import write_report
from loglens.sources.tables import read_lines, read_table, table_path


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    use_wall_clock(spark)
    return read_lines(spark, base_dir, "access_log"), read_table(spark, base_dir, "tracked_pages")


def page_view_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid views per tracked page."""
    return T.page_views(*_inputs(spark, base_dir))


def run_page_view_report(spark: SparkSession, base_dir: str, output: str) -> None:
    """Write ``request<TAB>views`` lines sorted by request, replacing ``output``."""
    write_report(page_view_report(spark, base_dir), output, "request", "views",
                 inputs=[base_dir, table_path(base_dir, "access_log")])


def unique_ips_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct client addresses per tracked page."""
    return T.unique_ips_per_page(*_inputs(spark, base_dir))


def unique_ip_report_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct addresses accumulated over tracked pages in page order."""
    return T.cumulative_unique_ips(*_inputs(spark, base_dir))


def run_unique_ip_report_as_coded(spark: SparkSession, base_dir: str, output: str) -> None:
    write_report(unique_ip_report_as_coded(spark, base_dir), output, "request", "unique_ips",
                 inputs=[base_dir, table_path(base_dir, "access_log")])


def hourly_view_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid requests per calendar hour."""
    use_wall_clock(spark)
    return T.hourly_views(read_lines(spark, base_dir, "access_log"))


def run_hourly_view_report(spark: SparkSession, base_dir: str, output: str) -> None:
    write_report(hourly_view_report(spark, base_dir), output, "hour", "views",
                 inputs=[base_dir, table_path(base_dir, "access_log")])


def browser_report_as_coded(spark: SparkSession, base_dir: str) -> DataFrame:
    """The browser job as it behaves: keyed by hour, hence equal to the hourly report."""
    return hourly_view_report(spark, base_dir)


def run_browser_report_as_coded(spark: SparkSession, base_dir: str, hourly_output: str) -> None:
    """Write the as-coded browser report into the hourly report's folder, replacing it."""
    write_report(browser_report_as_coded(spark, base_dir), hourly_output, "hour", "views",
                 inputs=[base_dir, table_path(base_dir, "access_log")])


def views_by_user_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.views_by_user_agent(read_lines(spark, base_dir, "access_log"))


def views_by_referrer_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.views_by_referrer_domain(read_lines(spark, base_dir, "access_log"))


def daily_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.daily_traffic_summary(read_lines(spark, base_dir, "access_log"))


def status_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.status_by_hour(read_lines(spark, base_dir, "access_log"))


def bytes_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.bytes_by_hour(read_lines(spark, base_dir, "access_log"))


def top_pages_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.top_pages_per_day(read_lines(spark, base_dir, "access_log"), 10)


def top_client_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.top_client_ips(read_lines(spark, base_dir, "access_log"), 20)


def referrer_page_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.referrer_page_flows(*_inputs(spark, base_dir))


def page_views_by_section(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.page_views_by_section(*_inputs(spark, base_dir))


def new_vs_returning_ips(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.new_vs_returning_ips(read_lines(spark, base_dir, "access_log"))


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search terms on the site and in referring searches, with requests and visitors."""
    use_wall_clock(spark)
    return search.search_terms(read_lines(spark, base_dir, "access_log"))


def not_found_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    use_wall_clock(spark)
    return T.not_found_paths(read_lines(spark, base_dir, "access_log"))


def referrer_domain_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid views per referring domain and day against the previous day, drops to zero included."""
    use_wall_clock(spark)
    return T.referrer_domain_trend(read_lines(spark, base_dir, "access_log")).select(
        "day", "referrer_domain", "views", "previous_day_views", "change"
    )


def views_by_browser_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid requests per browser family (crawler, script, chrome, safari, ...) from the full user agent."""
    return T.views_by_browser_family(read_lines(spark, base_dir, "access_log"))
