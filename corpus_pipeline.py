"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input
table directory. Every stage except the last returns the columns of ``documents``.

Stages never truncate text, and return an empty result for empty input. Extra columns, regardless of
name, pass through unchanged until the last stage, which ignores them.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from eurotally.llm.decontamination import drop_contaminated
from eurotally.llm.frames import configure_arrow_batch_size
from eurotally.llm.jaccard import drop_near_duplicates
from eurotally.llm.language import filter_by_language_score
from eurotally.llm.language_model import LanguageModel, fit_language_model
from eurotally.llm.mixing import SourceMix
from eurotally.llm.model_files import load_model
from eurotally.llm.queries import SOURCE_WEIGHTS, write_and_read_token_files
from eurotally.session import build_session
from eurotally.sources.catalog import read_table
from eurotally.sources.files import Folder
from eurotally.sources.scratch import create_scratch_folder

_TOKENS = "tokens"


def filter_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Drop documents whose text is mostly in unknown languages, is null, or contains no letters.

    Uses the model at ``model_path`` if given, and otherwise fits one on the ``lang`` labels. Unlabelled
    documents are scored like any other. Duplicate rows are kept or dropped together.

    Raises:
        ValueError: Some texts contain letters, but there is no model and no labelled text to fit one on.
    """
    configure_arrow_batch_size(spark)
    model = (
        load_model(spark, LanguageModel, model_path)
        if model_path
        else fit_language_model(docs)
    )
    if not model.languages and not docs.filter(r"text RLIKE r'\p{L}'").isEmpty():
        raise ValueError(
            "No text has a language label, so all would be dropped. Label some, or give a stored model."
        )
    return filter_by_language_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Ties on id are broken by the smallest text. Null and blank texts are never treated as duplicates,
    and rows with a null id are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, emitting a row each time a document is sampled.

    A null source is treated as a separate source, and null or blank texts have zero weight. Duplicate
    rows are all counted and are sampled together.
    """
    mix = SourceMix(docs)
    return mix.documents(mix.plan(mix.cyclic_weights(SOURCE_WEIGHTS)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's location, length and checksum.

    A null or empty text is encoded as just the end token, and null ids sort first. Duplicate rows are all written.
    """
    configure_arrow_batch_size(spark)
    return write_and_read_token_files(docs, folder)


STAGES = [
    ("language_id", filter_languages),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    keep_in: str | None = None,
    language_model: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet, and return the final output.

    Stage outputs and the ``tokens`` folder are written to ``keep_in``, or by default to a scratch folder
    that is deleted when the application exits. Rerunning with the same ``keep_in`` skips completed stages,
    so new input needs a new folder. Partial output from an interrupted stage is neither read nor deleted:
    the retry writes to a sibling folder such as ``tokens-attempt2``.
    """
    folder = keep_in or create_scratch_folder(spark, "corpus")
    stored = Folder(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        suffix = (
            _attempt(stored, name, _TOKENS)
            if stage_fn is write_tokens
            else _attempt(stored, name)
        )
        if stage_fn is filter_languages:
            stage_fn = partial(filter_languages, model_path=language_model)
        elif stage_fn is write_tokens:
            stage_fn = partial(write_tokens, folder=f"{folder}/{_TOKENS}{suffix}")
        if not stored.has(f"{name}{suffix}"):
            stage_fn(spark, docs, sf_dir).write.parquet(f"{folder}/{name}{suffix}")
        docs = spark.read.parquet(f"{folder}/{name}{suffix}")
    return docs


def _attempt(stored: Folder, name: str, *other_outputs: str) -> str:
    """Return the folder suffix of a stage's completed attempt, or the first unused suffix if there is none."""
    return next(
        suffix
        for suffix in chain([""], (f"-attempt{attempt}" for attempt in count(2)))
        if stored.has(f"{name}{suffix}/_SUCCESS")
        or not any(stored.has(out + suffix) for out in (name, *other_outputs))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for each stage's result and the token files; give it again to resume",
    )
    parser.add_argument(
        "--language-model",
        help="file of a stored model, for a corpus without language labels",
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output, options.language_model)
