"""Traffic reports over parsed access logs.

Each function takes the landed ``access_log`` line table (and, where the
report follows tracked pages, the ``tracked_pages`` allowlist) and returns the
report as a DataFrame.  Lines are filtered and narrowed before the
de-duplicating shuffle, and every count is a two-phase (partial, then final)
aggregation, so a client or page holding a large share of the traffic is
pre-aggregated inside each map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import access as A
from loglens.operators.access_log import (
    filter_pages,
    filter_valid_requests,
    parse_combined_log,
    timed_valid_lines,
    valid_lines,
    valid_page_lines,
    with_request_time,
)
from loglens.operators.lines import each_line_once
from loglens.operators.topk import top_k, top_k_per_group


def page_views(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Valid views per tracked page; pages without views give no row."""
    return valid_page_lines(lines, pages).groupBy("request").agg(F.count(F.lit(1)).alias("views"))


def unique_ips_per_page(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Exact distinct client addresses per tracked page."""
    pairs = valid_page_lines(lines, pages, "remote_addr").select("request", "remote_addr").distinct()
    return pairs.groupBy("request").agg(F.count(F.lit(1)).alias("unique_ips"))


def cumulative_unique_ips(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct addresses over each tracked page and every page sorting before it.

    An address is counted once, on the first page (in byte order) it visited;
    a running sum over pages then gives the accumulated count.  The first
    page comes from a window over each address's distinct pages (at most the
    allowlist's length, however busy the address), so every page with
    traffic keeps its row and the lines are read once.  The running window
    holds one row per tracked page with traffic, bounded by the allowlist.
    """
    pairs = valid_page_lines(lines, pages, "remote_addr").select("request", "remote_addr").distinct()
    first = F.min("request").over(Window.partitionBy("remote_addr"))
    per_page = pairs.withColumn("first_page", first).groupBy("request").agg(
        F.count_if(F.col("request") == F.col("first_page")).alias("new_ips")
    )
    running = Window.orderBy("request").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_page.select("request", F.sum("new_ips").over(running).cast("long").alias("unique_ips"))


def hourly_views(lines: DataFrame) -> DataFrame:
    """Valid requests to all pages per ``yyyyMMddHH`` hour; unparseable times are skipped."""
    return (
        timed_valid_lines(lines)
        .groupBy(F.col("hour_key").alias("hour"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def views_by_user_agent(lines: DataFrame) -> DataFrame:
    """Valid requests per two-token user-agent prefix, as the parser keeps it."""
    return valid_lines(lines, "http_user_agent").groupBy("http_user_agent").agg(F.count(F.lit(1)).alias("views"))


def views_by_referrer_domain(lines: DataFrame) -> DataFrame:
    """Valid requests per referring domain."""
    return (
        valid_lines(lines, "http_referer")
        .groupBy(A.referrer_domain(F.col("http_referer")).alias("referrer_domain"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def web_reports(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """All web reports in one pass over parsed requests: ``report, key, n``.

    ``page_views`` and ``unique_ips`` per tracked page, ``hourly_views``, ``browsers`` by
    user-agent prefix and ``referrers`` by domain, from valid requests.  Each request
    becomes one row per report that it counts for; they are summed up per
    client only where clients are counted, and inside each map task first.
    """
    listed = pages.select(F.col("page").alias("request"), F.lit(True).alias("tracked")).distinct()
    rows = filter_valid_requests(parsed).join(listed, "request", "left")

    def entry(report: str, key: Column, client: Column | None = None) -> Column:
        client = F.lit(None).cast("string") if client is None else client
        return F.struct(F.lit(report).alias("report"), key.alias("key"), client.alias("client"))

    page = F.when(F.col("tracked"), F.col("request"))
    entries = F.array(entry("page_views", page), entry("unique_ips", page, F.col("remote_addr")), entry("hourly_views", F.col("hour_key")),
                      entry("browsers", F.col("http_user_agent")), entry("referrers", A.referrer_domain(F.col("http_referer"))))
    counts = rows.select(F.inline(entries)).where("key is not null").groupBy("report", "key", "client").agg(F.count("*").alias("n"))
    n = F.sum(F.when(F.col("report") == "unique_ips", 1).otherwise(F.col("n")))
    return counts.groupBy("report", "key").agg(n.cast("long").alias("n"))


def weekly_page_review(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Each tracked page's week: views, visitors, errors, and last week's views.

    ``requests`` comes from the stored request table.  Every page has a row for each week
    in which the site was used at all; weeks start on Monday.  ``previous_views`` is null
    where the week before has no such rows.
    """
    week = F.date_trunc("week", "request_ts").cast("date")
    timed = requests.where("request_ts is not null").withColumn("week_start", week)
    per_client = filter_pages(timed, pages).groupBy("week_start", "request", "remote_addr").agg(
        F.count_if("valid").alias("v"), F.count_if(F.col("reject_reason") == "http_error").alias("e"))
    counts = per_client.groupBy("week_start", "request").agg(
        F.sum("v").alias("views"), F.count_if(F.col("v") > 0).alias("unique_ips"), F.sum("e").alias("errors"))
    # The report itself is the grid of weeks and pages.
    grid = timed.where("valid").select("week_start").distinct().crossJoin(pages.select(F.col("page").alias("request")).distinct())
    filled = grid.join(counts, ["week_start", "request"], "left").fillna(0, ["views", "unique_ips", "errors"])
    order = Window.partitionBy("request").orderBy("week_start")
    before = F.when(F.date_add(F.lag("week_start").over(order), 7) == F.col("week_start"), F.lag("views").over(order))
    return filled.withColumn("previous_views", before)


def daily_traffic_summary(lines: DataFrame) -> DataFrame:
    """Per day: valid views, distinct valid addresses, http errors and bad statuses.

    Counted first per day and address (which collapses a busy client inside
    each map task), then per day, so no distinct-count expansion is needed.
    """
    parsed = with_request_time(parse_combined_log(lines)).filter(F.col("request_ts").isNotNull())
    rows = each_line_once(parsed, "day", "remote_addr", "valid", "reject_reason")
    per_ip = rows.groupBy("day", "remote_addr").agg(
        F.count_if(F.col("valid")).alias("v"),
        F.count_if(F.col("reject_reason") == "http_error").alias("e"),
        F.count_if(F.col("reject_reason") == "bad_status").alias("b"),
    )
    return per_ip.groupBy("day").agg(
        F.sum("v").cast("long").alias("views"),
        F.count_if(F.col("v") > 0).alias("unique_ips"),
        F.sum("e").cast("long").alias("http_errors"),
        F.sum("b").cast("long").alias("bad_status"),
    )


def status_by_hour(lines: DataFrame) -> DataFrame:
    """Lines per hour and status text, whatever the status."""
    parsed = with_request_time(parse_combined_log(lines)).filter(F.col("hour_key").isNotNull())
    rows = each_line_once(parsed, "hour_key", "status")
    return rows.groupBy(F.col("hour_key").alias("hour"), "status").agg(F.count(F.lit(1)).alias("n_lines"))


def bytes_by_hour(lines: DataFrame) -> DataFrame:
    """Valid requests, bytes served and lines without a byte count, per hour."""
    rows = timed_valid_lines(lines, "body_bytes_sent").withColumn("b", A.bytes_number(F.col("body_bytes_sent")))
    return rows.groupBy(F.col("hour_key").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(F.col("b").isNull()).alias("missing_bytes"),
    )


def top_pages_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed request paths of each day (ties by path, byte order)."""
    counts = timed_valid_lines(lines, "request").groupBy("day", "request").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k_per_group(counts, ["day"], [F.desc("views"), F.asc("request")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "request", "views")


def top_client_ips(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most valid requests, with their share of all valid requests."""
    rows = valid_lines(lines, "remote_addr")
    counts = rows.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.select(F.sum("requests")).scalar()
    best = top_k(counts, [F.desc("requests"), F.asc("remote_addr")], k)
    return best.select(
        F.col("rank").cast("int").alias("rank"), "remote_addr", "requests",
        (F.col("requests") / total).alias("share"),
    )


def referrer_page_flows(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Valid tracked-page views per referring domain and page."""
    rows = valid_page_lines(lines, pages, "http_referer")
    return rows.groupBy(A.referrer_domain(F.col("http_referer")).alias("referrer_domain"), "request").agg(
        F.count(F.lit(1)).alias("views")
    )


def page_views_by_section(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Valid views and distinct visitors per site section and day."""
    parsed = with_request_time(filter_pages(parse_combined_log(lines).filter(F.col("valid")), pages))
    rows = each_line_once(parsed.filter(F.col("request_ts").isNotNull()), "request", "day", "remote_addr")
    sections = pages.select(F.col("page").alias("request"), "section")
    return (
        rows.join(sections, "request")
        .groupBy("section", "day")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("remote_addr").alias("unique_ips"))
    )


def new_vs_returning_ips(lines: DataFrame) -> DataFrame:
    """Per day, addresses seen for the first time and addresses that came back.

    The window runs over one address's distinct active days, which the length
    of the history bounds, however many requests the address sent.
    """
    pairs = timed_valid_lines(lines, "remote_addr").select("remote_addr", "day").distinct()
    first = pairs.withColumn("first_day", F.min("day").over(Window.partitionBy("remote_addr")))
    return first.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("new_ips"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_ips"),
    )


def not_found_paths(lines: DataFrame) -> DataFrame:
    """Requests answered with status ``404``: hits and distinct clients per path."""
    parsed = parse_combined_log(lines).filter(F.col("status") == "404")
    rows = each_line_once(parsed, "request", "remote_addr")
    return rows.groupBy("request").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("remote_addr").alias("unique_ips")
    )


def referrer_domain_trend(lines: DataFrame) -> DataFrame:
    """Valid views per referring domain and day, with the previous day's views and the change.

    A domain that sent views one day and none the next gets a row for that
    next day with zero views, as long as the log covers the day, so lost
    inbound links show up as drops.  Counts are aggregated per day and
    domain first; the day-over-day step is a join of that small table with
    itself shifted by a day, so a domain sending most traffic (such as
    direct visits, ``"-"``) is never handled row by row.
    """
    rows = timed_valid_lines(lines, "http_referer")
    counts = rows.groupBy(
        "day", A.referrer_domain(F.col("http_referer")).alias("referrer_domain")
    ).agg(F.count(F.lit(1)).alias("views"))
    shifted = counts.select(
        F.date_format(F.date_add(F.to_date("day"), 1), "yyyy-MM-dd").alias("day"), "referrer_domain",
        F.col("views").alias("previous_day_views"),
    )
    both = counts.join(shifted, ["day", "referrer_domain"], "full").na.fill(0, ["views", "previous_day_views"])
    # Keep the days the log covers: those with any views.  The window holds one
    # day's domains, already aggregated, and needs no second pass over the lines.
    covered = both.withColumn("__day_views", F.sum("views").over(Window.partitionBy("day")))
    return covered.filter(F.col("__day_views") > 0).drop("__day_views").withColumn(
        "change", F.col("views") - F.col("previous_day_views")
    )


# Browser families by the full user agent, tried in this order (first match wins, case ignored).
BROWSER_FAMILIES = (
    ("crawler", r"bot|crawl|spider|slurp|feedfetcher|scrapy|headless"),
    ("script", r"curl|wget|python|httpclient|java/|go-http"),
    ("edge", r"edg/"),
    ("opera", r"opr/|opera"),
    ("chrome", r"chrome/|crios/"),
    ("firefox", r"firefox/|fxios/"),
    ("safari", r"safari/"),
    ("other_webkit", r"applewebkit"),
    ("internet_explorer", r"msie|trident/"),
)
# The whole user agent: the last quoted field of a combined line.
FULL_AGENT_PATTERN = r'"([^"]*)"\s*$'


def browser_family(agent: Column) -> Column:
    """The family of a full user-agent string; ``unknown`` for an empty agent or ``-``."""
    expr = F.when((agent == "") | (agent == "-"), F.lit("unknown"))
    for family, pattern in BROWSER_FAMILIES:
        expr = expr.when(agent.rlike("(?i)(" + pattern + ")"), F.lit(family))
    return expr.otherwise(F.lit("other"))


def views_by_browser_family(lines: DataFrame) -> DataFrame:
    """Valid requests per browser family, with the number of distinct agent strings in each.

    Views are counted per full agent string first (a two-phase aggregation
    over few distinct agents), so the family rules run once per agent string
    rather than once per request.
    """
    parsed = filter_valid_requests(parse_combined_log(lines))
    rows = each_line_once(parsed, F.regexp_extract(F.col("value"), FULL_AGENT_PATTERN, 1).alias("agent"))
    per_agent = rows.groupBy("agent").agg(F.count(F.lit(1)).alias("views"))
    return per_agent.groupBy(browser_family(F.col("agent")).alias("browser_family")).agg(
        F.sum("views").cast("long").alias("views"), F.count(F.lit(1)).alias("agents")
    )
