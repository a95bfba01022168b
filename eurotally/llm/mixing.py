"""Mix sources to target weights by hash-based sampling, using only SQL functions and without sorting documents.

A source's target consists of a number of full passes plus a remainder. The remainder is sampled by
selecting the documents whose hash is below a threshold. A histogram of word counts by source and hash
bucket identifies the bucket containing that threshold, and only that bucket is split further. A larger
budget only raises thresholds, so each mix is a superset of all smaller ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    when,
)

from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.ordered import in_order, total
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet

_HASH_BITS = 60
_BITS_PER_LEVEL = 10
# A null source gets its own key, which sorts after those of all named sources.
_SOURCE_KEY = "coalesce(concat('+', source), '-')"
_WORD_COUNT_EXPR = (
    r"CAST(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0) AS bigint)"
)


class SourceMix:
    """Precomputed sizes of ``docs``, used to sample mixes for any weights and budgets.

    A document's size is its word count, split on ASCII whitespace; null text has size 0. Null is
    treated as a separate source. Documents are sampled whole, by the hash of ``seed`` and ``doc_id``,
    or of the text if the id is null. Sampling is therefore deterministic, and rows of a source that
    share an id are all counted and sampled together. Empty input gives empty output. Texts are never
    truncated, so one that is long relative to its source's target makes the mix less precise.
    """

    def __init__(self, docs: DataFrame, seed: int = 0) -> None:
        self._docs = docs
        self._draw = f"shiftrightunsigned(xxhash64({seed}L, doc_id, if(doc_id IS NULL, text, NULL)), {64 - _HASH_BITS})"
        doc_sizes = docs.selectExpr(
            "doc_id",
            f"{_SOURCE_KEY} AS key",
            f"{self._draw} AS draw",
            f"{_WORD_COUNT_EXPR} AS size",
        )
        self._sizes = stage_to_parquet(doc_sizes, "sizes")
        sources = summarize(
            self._sizes, ["key"], "sum(size) AS source_size", "count(*) AS n_docs"
        )
        self._sources = stage_to_parquet(
            sources.selectExpr("*", "if(key = '-', NULL, substr(key, 2)) AS source"),
            "sources",
        )

    def cyclic_weights(self, cycle: Sequence[float]) -> DataFrame:
        """Return ``source, weight``, assigning ``cycle`` round-robin to the sources in code point order, null last."""
        ranked = (
            in_order(self._sources.withColumn("all", lit(0)), ["all"], ["key"])
            .running(rank=total("1"))
            .rows
        )
        weight = array(*(lit(float(weight)) for weight in cycle))[
            ((col("rank") - 1) % len(cycle)).cast("int")
        ]
        return ranked.select("source", weight.alias("weight"))

    def plan(
        self, weights: DataFrame, budgets: Sequence[float] = (1.0,), max_passes: int = 3
    ) -> DataFrame:
        """Compute ``source_size``, ``target``, full ``passes`` and the remainder's ``threshold`` per budget and source.

        Each budget is a fraction of the total word count, split by the ``weight`` of each ``source``.
        Targets are capped at ``max_passes`` times the source's size, and the excess is redistributed by
        weight. A source without a positive weight gets nothing, and multiple weights for a source are summed.
        The threshold brings the sampled word count as close to the target as possible: within half a document.
        """
        source_weights = summarize(
            weights.filter("weight > 0"),
            [f"{_SOURCE_KEY} AS key"],
            "double(sum(weight)) AS weight",
        )
        weighted = self._sources.join(source_weights, "key", "left").fillna(
            {"weight": 0.0}
        )
        sources = stage_to_parquet(
            weighted.selectExpr("*", f"{max_passes} * source_size AS cap"), "weights"
        )
        total_words = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
        targets = union_by_name(
            *(
                sources.withColumns(
                    {
                        "budget": lit(budget),
                        "target": _allocate_word_budget(sources, budget * total_words),
                    }
                )
                for budget in sorted(set(map(float, budgets)))
            )
        ).withColumn(
            "passes", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        return self._with_thresholds(targets.drop("cap"))

    def taken(self, plan: DataFrame) -> DataFrame:
        """Return ``doc_id, source, budget, size, source_size, target, copies`` and words ``taken`` per row and budget."""
        rows = skew_join(self._sizes, plan, ["key"], "left", stored=True).withColumn(
            "copies", _num_copies()
        )
        return rows.selectExpr(
            "doc_id",
            "source",
            "budget",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )

    def documents(self, plan: DataFrame, budget: float = 1.0) -> DataFrame:
        """Return the mix for one of the plan's budgets, with all input columns and one row per sampled copy."""
        rows = pack_row_struct(self._docs, key=expr(_SOURCE_KEY), draw=expr(self._draw))
        with_plan = skew_join(
            rows, plan.filter(col("budget") == budget), ["key"], "left", stored=True
        )
        return unpack_row_struct(
            with_plan.select(
                "row", explode(array_repeat(lit(True), _num_copies().cast("int")))
            )
        )

    def _with_thresholds(self, targets: DataFrame) -> DataFrame:
        """Add each target's hash threshold, refining it one histogram level at a time.

        Until it is resolved, ``threshold`` is the lower bound of its bucket, ``missing`` is the number
        of words still needed from that bucket, and ``n_inside`` is the bucket's document count.
        """
        missing_expr = "target - passes * source_size AS missing"
        plan = stage_to_parquet(
            targets.selectExpr(
                "*", "0L AS threshold", missing_expr, "n_docs AS n_inside"
            ),
            "plan",
        )
        for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
            unresolved = plan.filter("missing > 0")
            if unresolved.isEmpty():
                break
            with_boundaries = plan.join(
                self._boundary_buckets(unresolved, shift), ["key", "budget"], "left"
            )
            updates = {
                "threshold": expr("coalesce(boundary.threshold, threshold)"),
                "missing": expr("coalesce(boundary.missing, 0D)"),
                "n_inside": col("boundary.n_inside"),
            }
            plan = stage_to_parquet(
                with_boundaries.withColumns(updates).drop("boundary"), "plan"
            )
        return plan.drop("missing", "n_inside")

    def _boundary_buckets(self, unresolved: DataFrame, shift: int) -> DataFrame:
        """Split each unresolved bucket and find the sub-bucket where the cumulative word count reaches ``missing``.

        If that sub-bucket holds a single hash, the threshold includes or excludes it, whichever is closer to the target.
        """
        outer_bucket_template = (
            f"shiftright({{}}, {shift + _BITS_PER_LEVEL}) AS outer_bucket"
        )
        unresolved_buckets = unresolved.selectExpr(
            "key",
            outer_bucket_template.format("threshold"),
            "budget",
            "missing",
            "n_inside",
        )
        rows = self._sizes.filter("size > 0").selectExpr(
            "key", outer_bucket_template.format("draw"), "draw", "size"
        )
        bucket_rows = skew_join(
            rows, unresolved_buckets, ["key", "outer_bucket"], stored=True
        )
        histogram = summarize(
            bucket_rows,
            ["key", "budget", "missing", f"shiftright(draw, {shift}) AS bucket"],
            "sum(size) AS words",
            "count(*) AS n_inside",
            "min(draw) AS first_draw",
            "min(draw) = max(draw) AS settled",
        )
        boundaries = histogram.selectExpr(
            "*",
            "missing - (sum(words) OVER (PARTITION BY key, budget ORDER BY bucket) - words) AS wanted",
        ).filter("wanted > 0 AND wanted <= words")
        return boundaries.selectExpr(
            "key",
            "budget",
            f"""named_struct(
                'threshold', if(settled, first_draw + int(2 * wanted >= words), shiftleft(bucket, {shift})),
                'missing', if(settled, 0D, wanted),
                'n_inside', n_inside) AS boundary""",
        )


def _num_copies() -> Column:
    return expr("passes + int(draw < threshold)")


def _allocate_word_budget(sources: DataFrame, word_budget: float) -> Column:
    """Allocate ``word_budget`` by weight, redistributing the excess until no further source reaches its cap."""
    is_capped, prev_n_capped = lit(False), -1
    while True:
        n_capped, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return expr("double(if(weight > 0, cap, 0))")
        allocation = (
            lit(float(word_budget - (capped_words or 0)))
            * col("weight")
            / uncapped_weight
        )
        if n_capped <= prev_n_capped:
            return least(allocation, col("cap"))
        is_capped = allocation >= col("cap")
        prev_n_capped = n_capped
