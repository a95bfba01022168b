"""Queries that run the operators with production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from eurotally.llm.boilerplate import drop_boilerplate
from eurotally.llm.decontamination import find_contamination
from eurotally.llm.frames import configure_arrow_batch_size
from eurotally.llm.infilling import fill_in_middle, restore_original_text
from eurotally.llm.jaccard import JaccardJoin
from eurotally.llm.language import identify_languages
from eurotally.llm.language_model import fit_language_model
from eurotally.llm.markup import extract_html_lines
from eurotally.llm.merkle import MerkleManifest
from eurotally.llm.mixing import SourceMix
from eurotally.llm.neighbours import VectorIndex
from eurotally.llm.preferences import format_preferences, tokenize_preferences
from eurotally.llm.quality import fit_quality_model, score_quality, with_sampled_labels
from eurotally.llm.token_files import read_token_files, write_token_files
from eurotally.llm.url_filter import UrlFilter
from eurotally.llm.warc import read_archives, write_archives
from eurotally.sources.catalog import read_table
from eurotally.sources.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster, at a Jaccard threshold of 0.75."""
    return JaccardJoin(_load_text_table(spark, data_dir, "documents")).components()


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, excluding the 25% marked ``held_out`` from training."""
    docs = _load_text_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(2, folds=4)
    )
    model = fit_language_model(docs.filter("NOT held_out AND doc_id IS NOT NULL"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark: matched word count, items and spans."""
    contamination = find_contamination(
        _load_text_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "spans",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours of every twentieth vector by inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop lines that appear on over 30% of its host's pages."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_html_lines(col("html")).alias("text")
    )
    return drop_boilerplate(pages).select(
        "page_id", "host", "n_lines", "n_dropped", "text"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and read the records back."""
    folder = keep_in or create_scratch_folder(spark, "archives")
    write_archives(_load_text_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    mix = SourceMix(read_table(spark, data_dir, "documents"))
    allocations = mix.taken(mix.plan(mix.cyclic_weights(SOURCE_WEIGHTS)))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    return write_and_read_token_files(
        _load_text_table(spark, data_dir, "documents"), keep_in
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the 20% marked ``held_out``."""
    is_held_out = _is_held_out(0, folds=5)
    docs = _load_text_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_quality_model(with_sampled_labels(docs, labels))
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the transformed and the restored text."""
    return fill_in_middle(
        _load_text_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_original_text(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def build_preference_examples(turns: DataFrame) -> DataFrame:
    """Convert each conversation pair to one prompt and two masked completions, as text and as token ids."""
    return tokenize_preferences(format_preferences(turns))


def url_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to the URL blocklist ``listed`` when no rule matches."""
    rules = pages.sparkSession.sql(
        f"VALUES {', '.join(map(repr, URL_RULES))} AS rules(host, path, verdict)"
    )
    verdicts = UrlFilter(rules, listed).judge(pages.select("page_id", "url"))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def audit_manifest(
    docs: DataFrame, copy: DataFrame, folder: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of ``docs`` and verify each row of ``copy`` against it. Proofs are returned as hashes."""
    manifest = MerkleManifest.write(
        docs,
        folder or create_scratch_folder(docs.sparkSession, "manifest"),
        LEAF_COLUMNS,
    )
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    return manifest.verify(copy).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_expr}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def write_and_read_token_files(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files to ``folder`` or scratch space, and read back ``doc_id, start, n_tokens, ids_crc32``."""
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark, "tokens")
    write_token_files(docs, folder, END_OF_DOCUMENT)
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for query ``name`` from this module's directory. The SQL is not meant to scale."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, configuring the Arrow batch size for processing its text in Python workers."""
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def _is_held_out(fold: int, folds: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {folds} <=> {fold}")
