"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and failures."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eurotally import DailyRates
from eurotally.jobs.loads import REJECTED_LINES
from eurotally.plans.inputs import Inputs
from eurotally.sources.catalog import stream_table
from eurotally.streaming.positions import live_positions
from eurotally.streaming.round_trips import live_round_trips
from eurotally.streaming.statements import live_cash_ledger, live_tax_forms
from eurotally.streaming.totals import (
    live_cash_by_week,
    live_trade_pl,
    live_withholding_matches,
)
from tests.support.comparison import assert_same_rows, expected_rows
from tests.support.failures import stopped_at
from tests.support.tables import make_arrow_table, collect_sorted_tuples
from tests.support.worked_example import EXPECTED_FORM, STATEMENT, quotes

N_PARTS = 3

# Query name -> (stream factory, input tables, whether it takes rates, last table written in each micro-batch).
STREAMS = {
    "stream_trade_pl": (live_trade_pl, ["trade_legs"], True, "trade_pl"),
    "stream_cash_by_week": (live_cash_by_week, ["cash_entries"], True, "cash_by_week"),
    "stream_withholding_match": (
        live_withholding_matches,
        ["cash_entries"],
        False,
        "withholding_matches",
    ),
    "stream_round_trips": (live_round_trips, ["trade_legs"], True, "round_trips"),
    "stream_corrected_positions": (
        live_positions,
        ["trade_legs", "trade_corrections"],
        False,
        "legs",
    ),
    "stream_upload_tax_forms": (live_tax_forms, ["statement_files"], True, "tax_forms"),
    "stream_cash_line_ingest": (live_cash_ledger, ["statement_lines"], True, "headers"),
}


def write_input_batch(
    source_dir: str, input_dir: Path, tables: list[str], offset: int, file_name: str
) -> None:
    """Copy one in ``N_PARTS`` rows of each unordered source table, starting at ``offset``, to ``input_dir``."""
    for name in tables:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        folder = input_dir / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(list(range(offset, table.num_rows, N_PARTS))),
            folder / f"{file_name}.parquet",
        )


def caught_up(spark, name: str, source_dir: str, folder: Path):
    """Run the stream ``name`` over all available input in ``folder / "inbox"`` and return its result."""
    build_stream, tables, takes_rates, _ = STREAMS[name]
    rates = [Inputs(spark, source_dir).rates] if takes_rates else []
    source_dfs = [
        stream_table(spark, str(folder / "inbox"), table, files_per_batch=1)
        for table in tables
    ]
    return build_stream(*source_dfs, *rates, str(folder / "output")).catch_up()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_late_rows_duplicates_and_mid_batch_failures(
    spark, awkward_dir, tmp_path, name
):
    _, tables, _, last_output_table = STREAMS[name]
    input_dir = tmp_path / "inbox"
    run_stream = partial(caught_up, spark, name, awkward_dir, tmp_path)
    write_input_batch(awkward_dir, input_dir, tables, 0, "first")
    assert not run_stream().isEmpty()
    write_input_batch(awkward_dir, input_dir, tables, 1, "second")
    with stopped_at(last_output_table):
        run_stream()
    with stopped_at(last_output_table, after_writing=True):
        run_stream()
    write_input_batch(awkward_dir, input_dir, tables, 2, "third")
    write_input_batch(awkward_dir, input_dir, tables, 0, "first-again")
    assert_same_rows(run_stream().toArrow(), expected_rows(name, awkward_dir))


@pytest.mark.parametrize("name", STREAMS)
def test_new_checkpoint_after_partial_batch_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, name
):
    build_stream, tables, takes_rates, last_output_table = STREAMS[name]
    write_input_batch(awkward_dir, tmp_path / "inbox", tables, 0, "first")
    with stopped_at(last_output_table):
        caught_up(spark, name, awkward_dir, tmp_path)

    inputs = Inputs(spark, awkward_dir)
    rates = [inputs.rates] if takes_rates else []
    restarted_stream = build_stream(
        *map(inputs.stream, tables), *rates, str(tmp_path / "output")
    )
    restarted_stream.start(checkpoint=str(tmp_path / "fresh")).awaitTermination()
    assert_same_rows(
        restarted_stream.read().toArrow(), expected_rows(name, awkward_dir)
    )


def test_running_stream_upserts_and_deletes_form_and_cleans_up_batch_checkpoints(
    spark, tmp_path
):
    input_dir = tmp_path / "statement_files.parquet"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    stream = live_tax_forms(
        stream_table(spark, str(tmp_path), "statement_files"),
        DailyRates.from_quotes(quotes(spark)),
        output_dir,
    )
    query = stream.start("1 second")

    def upload_and_process(file_id: int, day: int, text: str) -> tuple[list, list]:
        row = {
            "file_id": file_id,
            "statement_id": 1,
            "uploaded_at": datetime(2021, 1, day),
            "file_text": text,
        }
        pq.write_table(make_arrow_table("statement_files", [row]), tmp_path / "draft")
        (tmp_path / "draft").rename(input_dir / f"{file_id}.parquet")
        query.processAllAvailable()
        return collect_sorted_tuples(
            stream.read(), "name", "value"
        ), collect_sorted_tuples(
            REJECTED_LINES.open(spark, output_dir).read(), "reason"
        )

    try:
        assert upload_and_process(1, 2, STATEMENT) == (list(EXPECTED_FORM.items()), [])
        # Deliberately malformed: the last line is truncated inside a quoted field.
        assert upload_and_process(2, 3, STATEMENT + 'Notes,"cut') == (
            [],
            [("malformed",)],
        )
        assert upload_and_process(3, 1, STATEMENT) == ([], [("malformed",)])
    finally:
        query.stop()
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("batch-*"))
