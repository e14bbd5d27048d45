"""Scheduled-job outputs: written, read back, ordered, replaced on rerun, never inside their input."""

import glob
import os

import pytest

from loglens.plans import  traffic


def text_lines(folder):
    """Lines of a text output in part order (the order a reader of the folder sees)."""
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            text = fh.read()
        out.extend(text.split("\n")[:-1] if text else [])
    return out


@pytest.mark.parametrize("job,query,key,value", [
    (traffic.run_page_view_report, traffic.page_view_report, "request", "views"),
    (traffic.run_hourly_view_report, traffic.hourly_view_report, "hour", "views"),
    (traffic.run_unique_ip_report_as_coded, traffic.unique_ip_report_as_coded, "request", "unique_ips"),
])
def test_key_count_reports(spark, sf0001, scratch, job, query, key, value):
    out = os.path.join(scratch, "report")
    job(spark, sf0001, out)
    job(spark, sf0001, out)  # a rerun replaces the folder
    lines = text_lines(out)
    expected = {r[key]: r[value] for r in query(spark, sf0001).collect()}
    got = [line.split("\t") for line in lines]
    assert all(len(parts) == 2 for parts in got)
    assert {k: int(v) for k, v in got} == expected and len(got) == len(expected)
    keys = [k for k, _ in got]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_reports_refuse_an_output_inside_the_input(spark, sf0001):
    with pytest.raises(ValueError, match="overlaps"):
        traffic.run_page_view_report(spark, sf0001, os.path.join(sf0001, "report"))


def test_browser_report_replaces_the_hourly_folder(spark, sf0001, scratch):
    out = os.path.join(scratch, "hourly")
    traffic.run_hourly_view_report(spark, sf0001, out)
    before = text_lines(out)
    traffic.run_browser_report_as_coded(spark, sf0001, out)
    assert text_lines(out) == before
