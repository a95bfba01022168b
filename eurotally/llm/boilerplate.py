"""Dropping the lines that a site repeats on many of its pages, with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    split,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.markup import trimmed
from eurotally.llm.urls import extract_host
from eurotally.operators.grouping import summarize
from eurotally.operators.lookup import ROW_OVERHEAD_BYTES
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet

# A host's boilerplate is kept in this many lists, by hash, so that a line is looked for in a short one.
_NUM_BUCKETS = 256


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.3, min_pages: int = 2
) -> DataFrame:
    """``host, line_hash, n_pages, host_pages`` for each line that ``drop_boilerplate`` drops."""
    hashes = array_remove(
        array_distinct(transform(_lines(pages), _hash_line)), xxhash64(lit(""))
    )
    # Each page also has a null hash, so that one pass counts the pages with their lines.
    marks = array_append(coalesce(hashes, array()), lit(None).cast("bigint"))
    lines = pages.select(
        extract_host(col("url")).alias("host"), marks.alias("marks")
    ).select("host", explode_outer("marks").alias("line_hash"))
    counts = summarize(
        lines.filter("host != ''"), ["host", "line_hash"], "count(*) AS n_pages"
    )
    counts = stage_to_parquet(counts.filter(col("n_pages") >= min_pages), "line-counts")
    hosts = stage_to_parquet(
        summarize(counts, ["host"], "max(n_pages) AS host_pages"), "hosts"
    )
    shares = skew_join(
        counts.filter("line_hash IS NOT NULL"), hosts, ["host"], stored=True
    )
    return shares.filter(col("n_pages") / col("host_pages") > max_ratio)


def drop_boilerplate(
    pages: DataFrame, max_ratio: float = 0.3, min_pages: int = 2
) -> DataFrame:
    """Remove from ``text`` each line that more than ``max_ratio`` of the pages of its ``url``'s host have.

    ``text`` is a string, whose lines end at line feeds, or an array of lines, and comes back as a
    string. Adds ``host, n_lines, n_dropped``, replacing columns of those names. Lines are compared
    by a 64-bit hash, without blanks at their ends. Blank lines stay, and so does a line on fewer
    than ``min_pages`` pages, so a host's only page is left whole. A line counts once per page.

    Every row is a page, also a repeated one and one with a null text, which stays null. Pages
    without a host belong to no site and lose nothing. Pages and lines of any length are read whole.
    No rows give no rows.

    Counting shuffles only hashes. A host has at most ``1 / max_ratio`` times as many boilerplate
    lines as its average page has lines, so they fit one row.
    """
    buckets = summarize(
        find_boilerplate_lines(pages, max_ratio, min_pages),
        ["host", f"pmod(line_hash, {_NUM_BUCKETS}) AS bucket"],
        "collect_list(line_hash) AS hashes",
    )
    per_host = summarize(
        buckets,
        ["host"],
        "map_from_entries(collect_list(struct(bucket, hashes))) AS boilerplate",
        f"sum(8 * size(hashes) + octet_length(host) + {2 * ROW_OVERHEAD_BYTES}) AS n_bytes",
    )
    per_host = stage_to_parquet(per_host, "boilerplate")
    rows = pack_row_struct(pages, host=extract_host(col("url")), lines=_lines(pages))
    size = per_host.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
    joined = skew_join(rows, per_host, ["host"], "left", size=size, stored=True)
    known = joined.withColumn("hashes", transform("lines", _hash_line))
    is_boilerplate = f"array_contains(try_element_at(boilerplate, pmod(hashes[place], {_NUM_BUCKETS})), hashes[place])"
    kept = expr(f"filter(lines, (line, place) -> {is_boilerplate} IS NOT TRUE)")
    cleaned = known.withColumn("kept", kept).withColumns(
        {
            "text": array_join("kept", "\n"),
            "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
            "n_dropped": expr(
                "bigint(coalesce(array_size(lines) - array_size(kept), 0))"
            ),
        }
    )
    return unpack_row_struct(cleaned, "host", "text", "n_lines", "n_dropped")


def _lines(pages: DataFrame) -> Column:
    is_split = isinstance(pages.select("text").schema[0].dataType, ArrayType)
    return col("text") if is_split else split("text", "\n")


def _hash_line(line: Column) -> Column:
    return xxhash64(trimmed(line))
