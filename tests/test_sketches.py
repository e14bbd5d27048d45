"""Approximate and sampled reports stay within their stated error of the exact counts."""

import math
import os

import pytest

from loglens.plans import sketches
from tests.compare import duck

VALID = """
WITH lines AS (SELECT DISTINCT file_name, byte_offset, value FROM access_log),
tok AS (SELECT string_split(rtrim(value, ' '), ' ') AS t FROM lines),
v AS (
    SELECT t[1] AS remote_addr, t[7] AS request, t[10] AS bytes, substring(t[4], 2) AS time_local FROM tok
    WHERE len(t) >= 12 AND t[4] <> '' AND regexp_full_match(t[9], '[+-]?[0-9]+') AND TRY_CAST(t[9] AS INTEGER) < 400
)
"""


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_unique_ips_within_5_percent(spark, base):
    _, exact = duck(base, VALID + "SELECT request, count(DISTINCT remote_addr) FROM v "
                    "WHERE request IN (SELECT page FROM tracked_pages) GROUP BY request")
    got = {r.request: r.approx_unique_ips for r in sketches.approx_unique_ips_per_page(spark, base).collect()}
    assert set(got) == {r[0] for r in exact}
    for page, n in exact:
        assert abs(got[page] - n) <= 0.05 * n


def test_approx_visitors_per_hour(spark, base):
    _, exact = duck(base, VALID + """, h AS (SELECT remote_addr, strftime(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S'), '%Y%m%d%H') AS hour
        FROM v WHERE regexp_full_match(time_local, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
        SELECT hour, count(*), count(DISTINCT remote_addr) FROM h WHERE hour IS NOT NULL GROUP BY hour""")
    got = {r.hour: (r.views, r.approx_unique_ips) for r in sketches.approx_unique_visitors_per_hour(spark, base).collect()}
    assert set(got) == {r[0] for r in exact}
    for hour, views, n in exact:
        assert got[hour][0] == views and abs(got[hour][1] - n) <= 0.05 * n


def test_bytes_quantiles_rank_error(spark, base):
    _, rows = duck(base, VALID + "SELECT request, list(CAST(bytes AS BIGINT) ORDER BY CAST(bytes AS BIGINT)) FROM v "
                   "WHERE request IN (SELECT page FROM tracked_pages) AND regexp_full_match(bytes, '[0-9]+') GROUP BY request")
    got = {r.request: r for r in sketches.approx_bytes_quantiles(spark, base).collect()}
    assert set(got) == {r[0] for r in rows}
    for page, values in rows:
        n = len(values)
        r = got[page]
        assert r.n == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_heavy_hitters(spark, base):
    _, rows = duck(base, VALID + "SELECT remote_addr, count(*) FROM v GROUP BY remote_addr")
    total = sum(n for _, n in rows)
    got = {r.remote_addr: r for r in sketches.heavy_hitter_ips(spark, base).collect()}
    for ip, n in rows:
        if n >= 0.01 * total:
            assert ip in got and abs(got[ip].approx_requests - n) <= 0.001 * total
        if n < 0.009 * total:
            assert ip not in got


def test_sampled_page_views_within_bound(spark, base):
    _, rows = duck(base, VALID + "SELECT request, count(*) FROM v WHERE request IN (SELECT page FROM tracked_pages) GROUP BY request")
    got = {r.request: r.estimated_views for r in sketches.sampled_page_views(spark, base).collect()}
    exact = dict(rows)
    assert set(got) <= set(exact)
    for page, v in exact.items():
        est = got.get(page, 0.0)
        assert abs(est - v) <= 4 * math.sqrt(99 * v) + 100


def test_sampling_keeps_copies_together(spark):
    from loglens.operators.sketches import sample_lines
    from tests.helpers import line_table
    lines = line_table(spark, [("f", f"line {i}") for i in range(5000)])
    doubled = lines.unionByName(lines)
    kept = sample_lines(doubled, 0.1).groupBy("file_name", "byte_offset").count()
    assert {r["count"] for r in kept.collect()} == {2}
    assert 350 < kept.count() < 650
