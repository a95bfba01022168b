"""Match URLs against rules and an arbitrarily large blocklist, using only SQL functions.

Rules and blocklisted URLs share one lookup table, and each URL is expanded into the few join keys
that could match an entry. A blocked Bloom filter of the entries discards most keys map-side.
Only candidate matches are shuffled, and an exact hash join removes the false positives.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    expr,
    flatten,
    lit,
)

from eurotally.llm.bloom import BlockedBloomFilter
from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.urls import canonicalize_url, extract_host, extract_path
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet


class UrlFilter:
    """A URL filter that combines host and path rules with a blocklist of individual URLs.

    Args:
        rules: ``host, path, verdict``. A rule matches its host and all subdomains if its path is a
            prefix of the URL's path. Any verdict other than ``allow`` blocks. A null path is treated
            as empty, and a rule without a host is ignored.
        listed: Blocklist with a ``url`` column. Each entry blocks every URL with the same
            ``canonicalize_url`` result; nulls and duplicates are ignored.
        bits_per_key: Bloom filter size per key. Does not affect the results.
    """

    def __init__(
        self, rules: DataFrame, listed: DataFrame, bits_per_key: float = 16
    ) -> None:
        rules = rules.select(
            extract_host(concat(lit("://"), "host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            expr("if(verdict = 'allow', 'allow', 'block') AS verdict"),
        ).filter("host != ''")
        self._label_counts = _distinct_values_sql(rules, "size(split(host, '[.]'))")
        self._path_lengths = _distinct_values_sql(rules, "length(path)")
        # Hosts and canonical URLs never contain '#', so rule keys cannot collide with blocklist keys.
        rule_entries = rules.selectExpr(
            "concat(host, '#', path) AS key",
            "concat(host, path) AS rule",
            "length(host) AS host_length",
            "verdict",
        )
        blocklist_entries = listed.select(
            canonicalize_url(col("url")).alias("key")
        ).dropna()
        self._entries = stage_to_parquet(
            rule_entries.unionByName(
                blocklist_entries, allowMissingColumns=True
            ).distinct(),
            "entries",
        )
        self._bloom = BlockedBloomFilter.of(self._entries, "key", bits_per_key)

    def judge(self, pages: DataFrame) -> DataFrame:
        """Add ``host, path, rule, listed, verdict`` derived from ``url``, replacing columns with those names.

        The longest matching ``rule`` determines the verdict; ties go to the longer host, then to the
        blocking rule. If no rule matches, a ``listed`` URL is blocked and any other is allowed.
        A URL that is null or lacks ``://`` has an empty host and path and is allowed. All rows are
        preserved, and duplicate URLs get the same result. URLs are never truncated, and empty input
        produces empty output.
        """
        url = coalesce(col("url").cast("string"), lit(""))
        packed_pages = pack_row_struct(
            pages, url=url, host=extract_host(url), path=extract_path(url)
        )
        with_verdicts = skew_join(
            packed_pages,
            self._hits(packed_pages.drop("row")),
            ["url"],
            "left",
            stored=True,
        ).withColumns(
            {
                "listed": expr("coalesce(listed, false)"),
                "verdict": expr("coalesce(verdict, if(listed, 'block', 'allow'))"),
            }
        )
        return unpack_row_struct(
            with_verdicts, "host", "path", "rule", "listed", "verdict"
        )

    def _hits(self, urls: DataFrame) -> DataFrame:
        """Return ``url, rule, verdict, listed`` for each distinct URL that matches an entry."""
        keys = urls.filter("host != ''").select(
            "url", explode(self._keys()).alias("key")
        )
        candidates = self._bloom.mark(keys, "key").filter("possible")
        probes = stage_to_parquet(candidates.select("url", "key").distinct(), "probes")
        # Deduplicate so each key is joined once, however many URLs share it. Only true matches are joined back to URLs.
        probe_keys = probes.select("key").distinct()
        matched_entries = stage_to_parquet(
            self._entries.join(probe_keys.hint("shuffle_hash"), "key"), "keys"
        )
        hits = summarize(
            skew_join(probes, matched_entries, ["key"], size=math.inf, stored=True),
            ["url"],
            "max(struct(length(rule), host_length, verdict, rule)) AS best",
            "bool_or(rule IS NULL) AS listed",
        )
        return stage_to_parquet(
            hits.select("url", "best.rule", "best.verdict", "listed"), "hits"
        )

    def _keys(self) -> Column:
        """Build the join keys: the canonical URL and each host suffix/path prefix pair, at the lengths rules use."""
        host_suffixes = f"array_distinct(transform({self._label_counts}, n -> substring_index(host, '.', -n)))"
        prefix_lengths = f"filter({self._path_lengths}, n -> n <= length(path))"
        rule_keys = f"transform({host_suffixes}, tail -> transform({prefix_lengths}, n -> concat(tail, '#', left(path, n))))"
        return array_append(flatten(expr(rule_keys)), canonicalize_url(col("url")))


def _distinct_values_sql(rules: DataFrame, length_expr: str) -> str:
    """Collect the distinct values of ``length_expr`` as a SQL array. The longest rule's length bounds its size."""
    values = rules.selectExpr(f"sort_array(collect_set({length_expr}))").first()[0]
    return f"CAST(array({', '.join(map(str, values))}) AS array<int>)"
