"""Test streaming queries with late-arriving rows, restarts and replayed batches."""

from datetime import datetime
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from loanmill.sources.releases import Draft, ReleaseStore
from loanmill.streaming import live, runner
from loanmill.streaming.runner import StreamOptions, read_bronze_stream
from loanmill.streaming.succession import build_changelog
from tests.support import (
    NOW,
    TODAY,
    collect_by_key,
    column,
    make_loan,
    collect_records,
    write_parquet,
)

JANUARY, FEBRUARY, MARCH = (datetime(2021, month, 1) for month in (1, 2, 3))

# Loan 1 changes addr_state, loan 2 becomes invalid and then gets a late-arriving valid row, loan 3
# is corrected, and loan 4 has a load time tie where the higher-ranked row arrives first.
MICRO_BATCHES = [
    [
        make_loan(1),
        make_loan(2, addr_state="NY"),
        make_loan(3, grade="Z"),
        make_loan(4, total_pymnt="9"),
        make_loan(None),
    ],
    [
        make_loan(1, addr_state="TX", loan_status="Default", _loaded_at=MARCH),
        make_loan(2, dti="999", _loaded_at=MARCH),
    ],
    [
        make_loan(2, _loaded_at=FEBRUARY),
        make_loan(3, _loaded_at=FEBRUARY),
        make_loan(4, total_pymnt="8"),
        make_loan(1),
    ],
]


@pytest.fixture
def options(tmp_path):
    return StreamOptions(tmp_path / "checkpoint", clock=lambda: NOW)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a runner that fails a stream right after it publishes, forcing a batch replay."""
    original_publish = Draft.publish

    def publish_then_fail(draft, **bookmarks):
        original_publish(draft, **bookmarks)
        raise OSError("died before the checkpoint")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died before"
        ):
            patch.setattr(Draft, "publish", publish_then_fail)
            start_query().awaitTermination()

    return run


@pytest.fixture
def after_each_wave(spark, tmp_path, crash_once):
    def run(start_query):
        for batch_id, rows in enumerate(MICRO_BATCHES):
            write_parquet(
                tmp_path / "bronze" / f"{batch_id}.parquet", "loans_raw", rows
            )
            if batch_id == 1:
                crash_once(
                    lambda: start_query(read_bronze_stream(spark, tmp_path / "bronze"))
                )
            start_query(
                read_bronze_stream(spark, tmp_path / "bronze")
            ).awaitTermination()
            yield

    return run


def test_totals_apply_corrections_and_drop_empty_groups(
    spark, tmp_path, options, after_each_wave
):
    store = ReleaseStore(spark, tmp_path / "live")
    totals_per_batch = [
        {
            r["addr_state"]: (r["loans"], r["defaults"])
            for r in collect_records(store.current().table("portfolio_totals"))
        }
        for _ in after_each_wave(
            lambda df: live.start_portfolio_totals(df, store, options)
        )
    ]
    assert totals_per_batch == [
        {"CA": (2, 0), "NY": (1, 0)},
        {"CA": (1, 0), "TX": (1, 1)},
        {"CA": (2, 0), "TX": (1, 1)},
    ]


def test_latest_loans_count_each_delivery_exactly_once(
    spark, tmp_path, options, after_each_wave
):
    store = ReleaseStore(spark, tmp_path / "live")
    list(after_each_wave(lambda df: live.start_latest_loans(df, store, options)))
    loans = collect_by_key(store.current().table("latest_loans"), "id")
    get_history = itemgetter("deliveries", "first_loaded_at", "_loaded_at")
    assert {key: get_history(row) for key, row in loans.items()} == {
        "1": (3, JANUARY, MARCH),
        "2": (3, JANUARY, MARCH),
        "3": (2, JANUARY, FEBRUARY),
        "4": (2, JANUARY, JANUARY),
    }


@pytest.mark.parametrize("as_of", [TODAY, None])
def test_late_rows_are_counted_by_load_day(
    spark, tmp_path, options, after_each_wave, as_of
):
    store = ReleaseStore(spark, tmp_path / "live")
    list(
        after_each_wave(
            lambda df: live.start_quality_monitor(df, store, options, as_of)
        )
    )
    quality_by_day = collect_by_key(store.current().table("daily_quality"), "load_day")
    get_counts = itemgetter("deliveries", "null_id_rows", "failed_rows")
    assert {day.month: get_counts(row) for day, row in quality_by_day.items()} == {
        1: (7, 1, 1),
        2: (2, 0, 0),
        3: (2, 0, 1),
    }


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    store = ReleaseStore(spark, tmp_path / "live")
    bronze_dir = tmp_path / "bronze"
    bronze_dir.mkdir()
    options = StreamOptions(tmp_path / "checkpoint", interval="100 milliseconds")
    query = live.start_latest_loans(
        read_bronze_stream(spark, bronze_dir), store, options
    )
    try:
        for file_number in (1, 2):
            write_parquet(tmp_path / "upload.parquet", "loans_raw", [make_loan(1)])
            (tmp_path / "upload.parquet").rename(bronze_dir / f"{file_number}.parquet")
            # The first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert column(store.current().table("latest_loans"), "deliveries") == [
                file_number
            ]
    finally:
        query.stop()


def test_totals_require_no_loan_table_and_reset_with_new_checkpoint(spark, tmp_path):
    store = ReleaseStore(spark, tmp_path / "live")
    tied_rows = [
        make_loan(1, emp_title=title, out_prncp=str(n))
        for n, title in enumerate([None, "", "\0"])
    ]
    write_parquet(
        tmp_path / "bronze" / "1.parquet", "loans_raw", [*tied_rows, make_loan(2)]
    )
    for checkpoint in ("first", "second"):
        stream_df = read_bronze_stream(spark, tmp_path / "bronze")
        options = StreamOptions(tmp_path / checkpoint)
        live.start_portfolio_totals(stream_df, store, options).awaitTermination()
    assert list(store.current().tables) == ["portfolio_totals"]
    assert column(store.current().table("portfolio_totals"), "outstanding") == [402]


def test_sparse_keys_share_state_entries_and_keep_max_row_per_key(
    spark, tmp_path, options
):
    source_dir = str(tmp_path / "offers")
    num_keys = 40_000
    batch_deltas = []

    def record_batch_deltas(batch_df, _) -> None:
        batch_deltas.append(
            tuple(batch_df.selectExpr("sum(sign)", "sum(sign * amount)").first())
        )

    for num_rows, amount_expr in ((num_keys, "5L"), (100, "if(id % 2 = 0, 7L, 3L)")):
        source_df = spark.range(num_rows).selectExpr(
            "string(id * 1000) AS name", f"{amount_expr} AS amount"
        )
        source_df.write.mode("append").parquet(source_dir)
        stream_df = spark.readStream.schema(source_df.schema).parquet(source_dir)
        changelog_df = build_changelog(
            stream_df, "name", ["amount"], {"amount": "amount"}
        )
        query = runner.start(changelog_df, "append", record_batch_deltas, options)
        query.awaitTermination()
        assert (
            0
            < query.lastProgress["stateOperators"][0]["numRowsUpdated"]
            <= min(num_rows, num_keys / 2)
        )
    assert batch_deltas == [(num_keys, 5 * num_keys), (0, 100)]
