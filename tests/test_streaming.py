"""Streams must end with the batch result, whatever the arrival order, batches and restarts."""

from __future__ import annotations

import os
import random
import re

import pytest
from tallyhouse.operators import skew
from tallyhouse.sources.schemas import CUSTOMERS, SALES
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.snapshot import stream_table
from tallyhouse.sources.stored import BatchTable, KeyedTable
from tallyhouse.streaming import jobs, queries
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    SINGLE_PARTITION_CONF,
    count_rows_by_value,
    run_reference_sql,
    get_executed_plan,
    create_df,
    collect_rows,
    write_rows,
    write_snapshot,
)


def deliver_input_files(folder, table):
    """Deliver a table's rows shuffled: two files at first, and a third when resumed."""
    rows = generate_edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    for part in range(3):
        write_rows(
            folder / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
        )
        if part:
            yield


@pytest.mark.parametrize(
    ("job", "table", "stop_after_commit"),
    [
        (jobs.daily_sales, SALES, True),
        (jobs.customer_segments, SALES, False),
        (jobs.latest_customers, CUSTOMERS, True),
    ],
)
def test_an_aggregate_survives_a_stop_in_mid_batch(
    spark, odd_snapshot, tmp_path, monkeypatch, job, table, stop_after_commit
):
    commit = KeyedTable.commit

    def stop(*arguments):
        if stop_after_commit:
            commit(*arguments)
        raise OSError("stopped by the test")

    def catch_up():
        rows = stream_table(spark, str(tmp_path), table, files_per_batch=1)
        return job(rows, str(tmp_path / "out")).catch_up()

    for _ in deliver_input_files(tmp_path, table):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(KeyedTable, "commit", stop)
            catch_up()
        result = catch_up()
    assert count_rows_by_value(result) == count_rows_by_value(
        run_reference_sql(f"stream_{job.__name__}", odd_snapshot)
    )


def test_every_arriving_file_is_accounted_for_once(spark, configure, tmp_path):
    configure(SINGLE_PARTITION_CONF)
    landing = tmp_path / "landing"
    landing.mkdir()

    def accounts():
        lines = jobs.create_sales_csv_sink(
            spark, str(landing), str(tmp_path / "out")
        ).catch_up()
        return {
            os.path.basename(row[0]): row[1:]
            for row in collect_rows(jobs.summarize_source_files(lines))
        }

    # The short line and the word in place of a number are made up for this test.
    (landing / "b.csv").write_text(
        "header\nO1,P,1,20230101,,,,2,10\nO2,P,1,0,,,5,1,5\nO3,P\n"
    )
    assert accounts() == {"b.csv": (2, 1, 1, 25)}
    (landing / "a.csv").write_text("header\nO4,P,one,20230101,,,5,1,5\n\n")
    os.utime(landing / "a.csv", (10**9, 10**9))
    assert (
        accounts() == accounts() == {"a.csv": (0, 1, 0, None), "b.csv": (2, 1, 1, 25)}
    )
    for name in ("c.csv", "d.csv"):
        (landing / name).write_text("\nO5,P,1,20230101,,,5,1,5\n\t\n\0\n")
    assert accounts()["c.csv"] == accounts()["d.csv"] == (1, 2, 0, 5)


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_archived_files_land_once_and_their_stream_resumes(
    spark, odd_snapshot, tmp_path, monkeypatch, stop_after_commit
):
    commit = BatchTable.commit
    location = str(tmp_path / "out")

    def stop(*arguments):
        if stop_after_commit:
            commit(*arguments)
        raise OSError("stopped by the test")

    first_files = [
        line
        for line in generate_edge_case_tables()["feed_lines"]
        if line[2].startswith("in/")
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(BatchTable, "commit", stop)
        queries.stream_feed_files(
            spark, write_snapshot(tmp_path / "early", feed_lines=first_files), location
        )
    for _ in range(2):
        resumed = queries.stream_feed_files(spark, odd_snapshot, location)
        assert count_rows_by_value(resumed) == count_rows_by_value(
            run_reference_sql("stream_feed_files", odd_snapshot)
        )


def test_a_small_batch_shuffles_no_large_dimension(
    spark, configure, tmp_path, monkeypatch
):
    def recorded(rows):
        plans.append(get_executed_plan(rows))
        return materialize(rows)

    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    products = materialize(
        spark.range(10**5).selectExpr(
            "id AS product_key", "string(id) AS product_number"
        )
    )
    customers = materialize(
        spark.range(10**5).selectExpr("id AS customer_key", "id AS customer_id")
    )
    monkeypatch.setattr(skew, "materialize", recorded)
    batch = create_df(spark, [("O", "7", 8, 0, 0, 0, 9, 1, 9)], SALES)
    plans = []
    fact = recorded(
        jobs.create_fact_sink(batch, products, customers, str(tmp_path)).convert(batch)
    )
    assert collect_rows(fact.select("product_key", "customer_key")) == [(7, 8)]
    assert set(re.findall(r"\w+Join", " ".join(plans))) == {"BroadcastHashJoin"}
