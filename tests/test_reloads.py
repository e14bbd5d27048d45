"""Loads that overlap, repeat or bring nothing new leave the stored tables whole."""

import datetime as dt
import os

from pyspark.sql import functions as F

from loglens.operators.access_log import parse_combined_log
from loglens.operators.behaviour import traffic_anomaly_hours
from loglens.operators.cleaning import parse_common_log
from tests.helpers import line_table


def request(time, status="200"):
    return f'192.0.2.8 - - [{time} +0800] "GET /a HTTP/1.1" {status} 10 "-" "made-up/1.0"'


def test_carriage_return_and_long_status(spark):
    line = '192.0.2.8 - - [05/Mar/2026:10:00:00 +0800] "GET /a HTTP/1.1" 200 1'
    assert [r.matched for r in parse_common_log(line_table(spark, [("a.20260305", line), ("b.20260305", line + "\r")]))
            .orderBy("file_name").collect()] == [True, False]
    parsed = parse_combined_log(line_table(spark, [("f", request("05/Mar/2026:10:00:00", "99999999999"))])).collect()
    assert parsed[0].reject_reason == "http_error"


def test_anomalies_need_history_and_ignore_a_stray_date(spark):
    def log(days, extra=()):
        rows = [("f", request(f"{d:%d/%b/%Y}:{h:02}:00:{s:02}")) for d in days for h in range(24) for s in range(2 + h % 2)]
        return traffic_anomaly_hours(line_table(spark, rows + [("f", request(t)) for t in extra]))

    start = dt.date(2026, 3, 2)
    two = log([start, start + dt.timedelta(1)])
    assert two.count() == 48 and two.where("is_anomaly").count() == 0
    burst = [f"08/Mar/2026:05:{m:02}:{s:02}" for m in range(4) for s in range(30)]
    found = log([start + dt.timedelta(i) for i in range(8)], ["01/Jan/1970:00:00:00", *burst])
    assert found.count() == 9 * 24
    assert [r.hour for r in found.where(F.col("is_anomaly") & (F.col("hour") > "2026")).collect()] == ["2026030805"]
