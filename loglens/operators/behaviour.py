"""Traffic models: anomalous hours and automated clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.access_log import (
    filter_pages,
    filter_valid_requests,
    parse_combined_log,
    timed_valid_lines,
    with_request_time,
)
from loglens.operators.lines import each_line_once

# An hour is anomalous when its views lie this many standard deviations from the prediction.
ANOMALY_Z = 3.0


def traffic_anomaly_hours(lines: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Every hour of the covered range with its views, the prediction and an anomaly flag.

    The model predicts an hour from the same hour of the day on all other
    days (leave-one-out mean and standard deviation), so a burst or an outage
    is judged against the site's usual daily rhythm without learning from
    itself.  Hours without views count as zero on every day with views, so an
    outage shows and a stray date adds one day only.  An hour of the day seen on
    fewer than three days has no deviation and isn't judged.
    """
    hourly = timed_valid_lines(lines).groupBy("hour_key").agg(
        F.count(F.lit(1)).alias("views"), F.min(F.date_trunc("hour", "request_ts")).alias("hour_ts")
    )
    days = hourly.select(F.date_trunc("day", "hour_ts").alias("day")).distinct()
    grid = days.select(F.explode(F.sequence("day", F.expr("day + INTERVAL 23 HOURS"), F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))
    filled = grid.join(hourly.select("hour_ts", "views"), "hour_ts", "left").na.fill(0, ["views"])
    filled = filled.withColumn("hod", F.hour("hour_ts"))
    by_hod = Window.partitionBy("hod")
    x = F.col("views").cast("double")
    n = F.count(F.lit(1)).over(by_hod)
    s = F.sum(x).over(by_hod)
    q = F.sum(x * x).over(by_hod)
    mean = (s - x) / (n - 1)
    var = ((q - x * x) - (n - 1) * mean * mean) / (n - 2)
    scored = filled.select(
        F.date_format("hour_ts", "yyyyMMddHH").alias("hour"), F.col("views").cast("long").alias("views"),
        F.when(n > 1, mean).alias("expected"), F.when(n > 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
    )
    z = F.when(F.col("stddev").isNotNull(),
               (F.col("views") - F.col("expected")) / F.greatest(F.col("stddev"), F.lit(1.0)))
    return scored.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > z_limit, F.lit(False))
    )


# Words that mark an automated agent (case-insensitive).
BOT_AGENT_PATTERN = r"(?i)(bot|crawl|spider|slurp|curl|wget|python|httpclient|java/|go-http|feedfetcher|scrapy|headless)"
# The whole user agent: the last quoted field of a combined line.
FULL_AGENT_PATTERN = r'"([^"]*)"\s*$'
STATIC_PATTERN = r"^/(static|assets|img|images|css|js)/|\.(css|js|png|jpe?g|gif|svg|ico|woff2?)$"


def crawler_client_detection(lines: DataFrame) -> DataFrame:
    """Per client address: behaviour features and a crawler / person verdict.

    Features come from every parsed line of the address (any status):
    automated-agent share, requests for ``/robots.txt``, static-asset share
    (browsers fetch assets, crawlers mostly do not), error share, request
    rate while active, and path variety.  An address is a crawler when its
    agents say so, when it asks for robots.txt, or when it is fast and
    fetches no assets.  All features are aggregates per address, combined
    map-side, so a very busy client does not weigh on one task.
    """
    parsed = with_request_time(parse_combined_log(lines)).filter(F.col("reject_reason").isNull()
                                                                  | (F.col("reject_reason") != "malformed"))
    full_agent = F.regexp_extract(F.col("value"), FULL_AGENT_PATTERN, 1)
    rows = each_line_once(parsed, "remote_addr", "request", full_agent.alias("agent"), "valid", "request_ts")
    feats = rows.groupBy("remote_addr").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg(F.col("agent").rlike(BOT_AGENT_PATTERN).cast("double")).alias("bot_agent_share"),
        F.count_if(F.col("request").startswith("/robots.txt")).alias("robots_hits"),
        F.avg(F.col("request").rlike(STATIC_PATTERN).cast("double")).alias("static_share"),
        F.avg((~F.col("valid")).cast("double")).alias("error_share"),
        F.approx_count_distinct("request").alias("distinct_paths"),
        F.approx_count_distinct(F.date_trunc("hour", "request_ts")).alias("active_hours"),
    )
    rate = F.col("requests") / F.greatest(F.col("active_hours"), F.lit(1))
    feats = feats.withColumn("requests_per_active_hour", rate)
    reason = (
        F.when(F.col("bot_agent_share") >= 0.5, F.lit("agent"))
        .when(F.col("robots_hits") > 0, F.lit("robots.txt"))
        .when((F.col("requests_per_active_hour") >= 30) & (F.col("static_share") < 0.05), F.lit("rate"))
    )
    return feats.withColumn("crawler_reason", reason).withColumn("is_crawler", F.col("crawler_reason").isNotNull())


def crawler_traffic_share(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Per day and tracked page: valid views, views from crawler addresses and their share.

    Crawlers are the addresses :func:`crawler_client_detection` flags.  Views
    are first counted per day, page and address (a busy crawler collapses
    inside each map task), then joined with the crawler list on the address.
    The join carries no broadcast hint: the crawler list grows with the data,
    so adaptive execution broadcasts it only when its measured size is small.
    """
    crawlers = crawler_client_detection(lines).filter(F.col("is_crawler")).select(
        "remote_addr", F.lit(True).alias("crawler")
    )
    parsed = with_request_time(filter_pages(filter_valid_requests(parse_combined_log(lines)), pages))
    rows = each_line_once(parsed.filter(F.col("request_ts").isNotNull()), "day", "request",
                                                               "remote_addr")
    per_ip = rows.groupBy("day", "request", "remote_addr").agg(F.count(F.lit(1)).alias("n"))
    tagged = per_ip.join(crawlers, "remote_addr", "left")
    is_crawler = F.coalesce(F.col("crawler"), F.lit(False))
    out = tagged.groupBy("day", "request").agg(
        F.sum("n").cast("long").alias("views"),
        F.coalesce(F.sum(F.when(is_crawler, F.col("n"))), F.lit(0)).cast("long").alias("crawler_views"),
        F.count_if(is_crawler).alias("crawler_clients"),
    )
    return out.withColumn("crawler_share", F.col("crawler_views") / F.col("views"))
