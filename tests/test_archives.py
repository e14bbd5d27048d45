"""Archives are read in memory; damaged ones yield nothing and are reported.  Compaction keeps order."""

import gzip
import io
import os
import tarfile
import zipfile

import pytest

from loglens.operators.compaction import merged_lines, ordered_lines, write_compacted
from tests.helpers import line_table

A = b"line one\nline two\n"
B = b"only\nno final newline"


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("logs/h/", "")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _targz(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tf:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tf.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _tar(members):
    return gzip.decompress(_targz(members))


def archives(spark):
    good_zip = _zip({"logs/h/access.log.20260308.0": A, "logs/h/access.log.20260308.1": B})
    rows = [
        ("a/x.zip", good_zip),
        ("a/y.tar.gz", _targz({"logs/h/access.log.20260309.0": A})),
        ("a/access.log.20260310.gz", gzip.compress(A + b"\n")),
        # Made up for the test: the "cut" archives are deliberately truncated copies.
        ("a/cut.zip", good_zip[: len(good_zip) // 2]),
        ("a/cut.tar.gz", _targz({"m": A * 500})[:60]),
        ("a/cut.gz", gzip.compress(A * 100)[:-12]),
    ]
    return spark.createDataFrame(rows, "archive_name string, content binary")


def test_no_python_outside_archive_reader(spark, sf0001):
    from loglens.plans import traffic
    plan = traffic.page_view_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "MapInPandas" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("bucket", [1 << 26, 64])
def test_merged_lines_order_and_trailer(spark, bucket):
    rows = [("b/f2", f"b{i}") for i in range(30)] + [("a/f1", f"a{i}") for i in range(30)]
    lines = line_table(spark, rows)
    lines = lines.unionByName(lines)
    got = merged_lines(lines, bucket_bytes=bucket).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 61))
    assert [r.value for r in got] == [f"a{i}" for i in range(30)] + [f"b{i}" for i in range(30)]
    with_trailer = merged_lines(lines, trailer="--end--", bucket_bytes=bucket).orderBy("seq").collect()
    assert [r.value for r in with_trailer][30] == "--end--" and with_trailer[-1].value == "--end--"


def test_write_compacted(spark, scratch):
    rows = [("f%02d" % (i % 5), f"v{i:03d}") for i in range(100)]
    lines = line_table(spark, rows)
    out = os.path.join(scratch, "merged")
    write_compacted(merged_lines(lines), out, 3)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) == 3
    text = []
    for p in parts:
        with open(os.path.join(out, p)) as fh:
            text += fh.read().splitlines()
    expected = [v for _, v in sorted(rows, key=lambda r: (r[0], int(r[1][1:])))]
    assert text == expected
    with pytest.raises(Exception):
        write_compacted(merged_lines(lines), out, 3)


def test_write_compacted_with_trailers_without_numbering(spark, scratch):
    rows = [("f%02d" % (i % 3), f"v{i:03d}") for i in range(30)]
    out = os.path.join(scratch, "merged_trailer")
    write_compacted(ordered_lines(line_table(spark, rows), "--end--"), out, 2)
    text = []
    for p in sorted(p for p in os.listdir(out) if p.startswith("part-")):
        with open(os.path.join(out, p)) as fh:
            text += fh.read().split("\n")[:-1]
    expected = []
    for f in ("f00", "f01", "f02"):
        expected += [v for name, v in rows if name == f] + ["--end--"]
    assert text == expected
