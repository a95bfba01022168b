"""Tests for the queries and pipeline on sample tables, against brute force, reference SQL and held-out labels."""

from __future__ import annotations

import hashlib
import random
import string
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eurotally.llm import queries
from eurotally.llm.language_model import fit_language_model
from eurotally.llm.model_files import save_model
from eurotally.llm.tokenizing import broadcast_vocabulary
from tests.llm.brute_force import (
    find_benchmark_hits,
    find_nearest_neighbours,
    remove_boilerplate,
)
from tests.llm.support import make_df, in_order, generate_text, collect_sorted_tuples

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def read_table_rows(path, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def run_sql(name, **tables):
    connection = duckdb.connect()
    for table, path in tables.items():
        connection.register(table, pq.read_table(path))
    return in_order(connection.sql(queries.load_reference_sql(name)).fetchall())


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("ngram_jaccard_join", "documents"),
        ("warc_round_trip", "pages"),
        ("infilling_round_trip", "documents"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name, table):
    actual = collect_sorted_tuples(getattr(queries, name)(spark, sample_dir))
    assert actual == run_sql(name, **{table: f"{sample_dir}/{table}.parquet"})


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(f"{sample_dir}/documents.parquet", "doc_id", "lang"))
    predictions = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(f"{sample_dir}/labels.parquet", "doc_id", "quality"))
    doc_ids = sorted(
        doc_id
        for (doc_id,) in read_table_rows(f"{sample_dir}/documents.parquet", "doc_id")
    )
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert sorted((row.doc_id, row.held_out) for row in predictions) == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in doc_ids
    ]
    held_out = [row for row in predictions if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.95
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )


def test_site_line_dedup_matches_brute_force(spark, sample_dir):
    pages = read_table_rows(f"{sample_dir}/pages.parquet", "page_id", "url", "html")
    assert collect_sorted_tuples(
        queries.site_line_dedup(spark, sample_dir)
    ) == remove_boilerplate(pages)


def test_url_verdicts_match_reference_sql_and_brute_force(spark, sample_dir, tmp_path):
    pages_path = f"{sample_dir}/pages.parquet"
    blocklist_path = f"{tmp_path}/listed.parquet"
    pq.write_table(pq.read_table(pages_path, columns=["url"])[:40], blocklist_path)
    actual = collect_sorted_tuples(
        queries.url_verdicts(
            spark.read.parquet(pages_path), spark.read.parquet(blocklist_path)
        )
    )
    assert actual == run_sql("url_verdicts", pages=pages_path, listed=blocklist_path)
    for _, host, path, rule, verdict, is_listed in actual:
        matching_rules = [
            (h + p, v)
            for h, p, v in queries.URL_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        fallback = None, "block" if is_listed else "allow"
        assert (rule, verdict) == max(
            matching_rules, key=lambda match: len(match[0]), default=fallback
        )
    assert sum(row[-1] for row in actual) >= 40


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(spark, sample_dir):
    pages = sorted(read_table_rows(f"{sample_dir}/pages.parquet", "page_id", "html"))
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    canonical_ids = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, sample_dir).drop("error")
    ) == [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    ]


def test_source_mixing_is_within_half_a_document_of_each_target(spark, sample_dir):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for source, text in read_table_rows(
        f"{sample_dir}/documents.parquet", "source", "text"
    ):
        source_sizes[source] += len(text.encode().split())
        max_doc_sizes[source] = max(max_doc_sizes[source], len(text.encode().split()))
    remaining_weights = {
        source: index % 3 + 1 for index, source in enumerate(sorted(source_sizes))
    }
    targets = {}
    for source in sorted(
        remaining_weights, key=lambda name: source_sizes[name] / remaining_weights[name]
    ):
        share = (
            (source_sizes.total() - sum(targets.values()))
            * remaining_weights[source]
            / sum(remaining_weights.values())
        )
        targets[source] = min(share, 3 * source_sizes[source])
        del remaining_weights[source]
    for row in queries.source_mixing(spark, sample_dir).collect():
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_benchmark_hits_match_brute_force(spark, sample_dir):
    items = read_table_rows(f"{sample_dir}/benchmark.parquet", "item_id", "text")
    docs = read_table_rows(f"{sample_dir}/documents.parquet", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in find_benchmark_hits(docs, items)
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_decontamination(spark, sample_dir).drop("spans")
        )
        == expected
    )


def test_nearest_neighbours_reach_90_percent_recall_with_exact_scores(
    spark, sample_dir
):
    vectors = read_table_rows(f"{sample_dir}/embeddings.parquet", "vec_id", "embedding")
    exact = find_nearest_neighbours(
        vectors, [vec_id for vec_id, _ in vectors if vec_id % 20 == 0], 20
    )
    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, sample_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(exact)
    assert len(
        {(query_id, vec_id, score) for query_id, _, vec_id, score in exact}
        & set(actual)
    ) >= 0.9 * len(exact)


@pytest.mark.parametrize("query", [queries.site_line_dedup, queries.source_mixing])
def test_sql_only_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_language_filter_drops_unknown_languages_and_requires_labels_or_model(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    # Synthetic texts: random letters, plus one sentence each in Polish, Swahili and Finnish.
    texts = [
        " ".join("".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(20))
        for _ in range(100)
    ]
    texts += [
        "Wczoraj wieczorem poszliśmy nad rzekę, żeby popatrzeć na zachód słońca.",
        "Jana jioni tulikwenda mtoni kuangalia jua likizama pamoja na watoto.",
        "Eilen illalla menimme joelle katsomaan auringonlaskua lasten kanssa.",
    ]
    unknown_lang_docs = make_df(
        spark, [(-1, text, None, "web", len(text)) for text in texts], DOC_SCHEMA
    )
    retained_ids = collect_sorted_tuples(
        corpus_pipeline.filter_languages(
            spark, docs.union(unknown_lang_docs), sample_dir
        ),
        "doc_id",
    )
    assert (-1,) not in retained_ids and len(retained_ids) > 0.995 * docs.count()

    unlabelled = docs.union(unknown_lang_docs).selectExpr(
        "doc_id", "text", "NULL AS lang"
    )
    model_path = f"{tmp_path}/model.npz"
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.filter_languages(spark, unlabelled, sample_dir)
    save_model(spark, fit_language_model(docs), model_path)
    assert (
        collect_sorted_tuples(
            corpus_pipeline.filter_languages(spark, unlabelled, sample_dir, model_path),
            "doc_id",
        )
        == retained_ids
    )


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, sample_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(queries, "read_token_files", simulate_failure)
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "drop_near_duplicates", simulate_failure)
    result = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert list(tmp_path.glob("tokens-attempt2/*.tok"))
    paths = [
        f"{sample_dir}/documents.parquet",
        *(tmp_path / name for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    assert len({tuple(pq.read_table(path).column_names) for path in paths}) == 1
    raw, lang_filtered, deduplicated, decontaminated, mixed = (
        read_table_rows(path, "doc_id", "text") for path in paths
    )

    assert set(lang_filtered) <= set(raw) and len(lang_filtered) > 0.97 * len(raw)
    canonical_ids = {
        component_id
        for *_, component_id in run_sql("ngram_jaccard_join", documents=paths[1])
    }
    assert (
        sorted(deduplicated)
        == sorted(doc for doc in lang_filtered if doc[0] in canonical_ids)
        != sorted(lang_filtered)
    )
    items = read_table_rows(f"{sample_dir}/benchmark.parquet", "item_id", "text")
    uncontaminated_ids = [
        doc_id
        for doc_id, _, n_hit, _ in find_benchmark_hits(deduplicated, items)
        if not n_hit
    ]
    assert sorted(doc_id for doc_id, _ in decontaminated) == uncontaminated_ids and len(
        decontaminated
    ) < len(deduplicated)
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert sum(len(text.split()) for _, text in mixed) == pytest.approx(
        sum(len(t.split()) for _, t in decontaminated), rel=0.03
    )

    tokenizer = Tokenizer.from_str(broadcast_vocabulary(spark).value["json"])
    expected = []
    offset = 0
    for doc_id, text in sorted(mixed):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert collect_sorted_tuples(result) == expected


@pytest.mark.parametrize("n_rows", [0, 7])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, sample_dir, tmp_path, n_rows
):
    rows = [(1, "the same text", "en", None, None)] * 2 + [
        (None, "other text", None, None, 1)
    ]
    rows += [
        (2, None, "en", "a", 0),
        (3, "", None, "a", 0),
        (4, "12", "de", "b", 2),
        (5, "The same text", "en", None, 9),
    ]
    docs = make_df(spark, rows[:n_rows], DOC_SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS score", "3 AS size", "4 AS n_hit"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pq.read_table(f"{sample_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    actual = collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    assert actual == ([(None, 0, 3), (1, 3, 4)] if n_rows else [])


def test_filters_do_not_truncate_long_documents(spark, sample_dir):
    (_, passage), *_ = read_table_rows(
        f"{sample_dir}/benchmark.parquet", "item_id", "text"
    )
    long_text = generate_text(random.Random(1), 100_000)
    docs = make_df(
        spark,
        [
            (1, long_text, "aa", "a", None),
            (2, f"{long_text} {passage}", "aa", "a", None),
        ],
        DOC_SCHEMA,
    )
    lang_filtered = corpus_pipeline.filter_languages(spark, docs, sample_dir)
    assert collect_sorted_tuples(
        corpus_pipeline.decontaminate(spark, lang_filtered, sample_dir),
        "doc_id",
        "text",
    ) == [(1, long_text)]
