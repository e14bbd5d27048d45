"""What visitors search for, from the query strings of requests and referrers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.access_log import valid_lines

SEARCH_PATH, SEARCH_FIELD = "/search", "q"


def query_string(url: Column) -> Column:
    """The text from the first ``?`` to the next ``#`` or the end; null without a ``?``."""
    return F.when(F.contains(url, F.lit("?")), F.substring_index(F.regexp_replace(url, r"(?s)^[^?]*\?", ""), "#", 1))


def query_field(query: Column, name: str) -> Column:
    """The value of the first field called exactly ``name``, as written; null without one."""
    named = F.filter(F.split(query, "&"), lambda f: (f == name) | f.startswith(name + "="))
    return F.substr(F.get(named, F.lit(0)), F.lit(len(name) + 2))


def percent_decoded(text: Column) -> Column:
    """``+`` as a space and each ``%XX`` as a byte; text with a broken escape or invalid UTF-8 stays as written."""
    parts = F.split(F.replace(text, F.lit("+"), F.lit(" ")), "%")
    escaped = F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0)))
    decoded = F.concat(F.get(parts, F.lit(0)), F.array_join(F.transform(
        escaped, lambda p: F.concat(F.unhex(F.substr(p, F.lit(1), F.lit(2))).cast("string"), F.substr(p, F.lit(3)))), ""))
    whole = F.forall(escaped, lambda p: p.rlike("^[0-9A-Fa-f]{2}"))
    return F.when(whole & F.is_valid_utf8(decoded), decoded).otherwise(text)


def search_terms(lines: DataFrame) -> DataFrame:
    """Requests and visitors per search term, for searches on the site and searches elsewhere that led to it."""
    rows = valid_lines(lines, "remote_addr", "request", "http_referer")
    on_site = F.when(F.substring_index("request", "?", 1) == SEARCH_PATH, query_string(F.col("request")))
    elsewhere = query_string(F.replace("http_referer", F.lit('"'), F.lit("")))
    both = rows.select("remote_addr", F.inline(F.array(
        F.struct(F.lit("site").alias("source"), on_site.alias("query")), F.struct(F.lit("referrer").alias("source"), elsewhere.alias("query")))))
    # The value comes out of a one-element generator, so that the filter doesn't repeat the decoding.
    raw = both.where("query is not null").select("remote_addr", "source", F.explode(F.array(query_field(F.col("query"), SEARCH_FIELD))).alias("raw"))
    term = F.trim(F.regexp_replace(F.lower(percent_decoded(F.col("raw"))), r"[ \t\n\r]+", " "))
    terms = raw.where("raw <> ''").select("remote_addr", "source", F.explode(F.array(term)).alias("term")).where("term <> ''")
    per_visitor = terms.groupBy("source", "term", "remote_addr").agg(F.count("*").alias("n"))
    return per_visitor.groupBy("source", "term").agg(F.sum("n").cast("long").alias("requests"), F.count("*").alias("visitors"))
