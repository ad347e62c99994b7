"""Test the query plans and data skew handling required for large inputs."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from loadledger.jobs.audit import audit_revisions
from loadledger.jobs.series import init_store_from_series
from loadledger.operators import range_totals, ranking, requests, revisions
from loadledger.operators.rows import repeat_rows
from loadledger.operators.series import within_dates
from loadledger.operators.skew import salted_join, split_hot_keys
from loadledger.plans import analytics, quality, reports
from loadledger.plans.catalog import all_queries, sql_of
from loadledger.runtime import broadcast_if_small
from loadledger.schemas import OBSERVATION_KEY
from loadledger.sources.paging import pages_to_responses
from loadledger.sources.responses import parse_responses
from loadledger.sources.tables import read_both_series, read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    day,
    make_df,
    make_observation,
    page,
    rows_of,
    make_series_rows,
    write_tables,
)
from tests.comparison import assert_matches_sql


def get_query_plan(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    plan = get_query_plan(reports.weekly_confirmed_demand(spark, sample))
    assert "EqualTo(type,D)" in plan and "LessThan(value,Infinity)" in plan
    assert "note" not in plan and "timezone" not in plan


def test_date_range_prunes_month_partitions(spark, store, sample):
    init_store_from_series(store, read_both_series(spark, sample), ["respondent"])
    plan = get_query_plan(
        within_dates(store.series["respondent"].read(), day(40), day(50))
    )
    assert re.search(r"PartitionFilters: .*month_start#\d+ >= 2024-02-01", plan)


@pytest.mark.parametrize(
    "query",
    [
        quality.series_gaps,
        quality.robust_outliers,
        analytics.weekly_decomposition,
        analytics.rolling_demand,
    ],
)
def test_windows_over_a_series_share_one_shuffle(spark, sample, query):
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_query_plan(query(spark, sample)))) == 1
    )


def test_join_side_is_broadcast_only_if_small(spark):
    def get_join_plan(max_rows):
        return get_query_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "SortMergeJoin" in get_join_plan(9)


def test_row_numbers_are_consecutive_across_partitions(many_partitions):
    df = many_partitions.range(3000).selectExpr(
        "id", "least(id % 9, 3) AS team", "id * 7919 % 5 AS score"
    )
    expected, team_counts = [], {}
    for row_id, team, _ in sorted(df.collect(), key=lambda row: (row.score, row.id)):
        team_counts[team] = team_counts.get(team, 0) + 1
        expected.append((row_id, team_counts[team]))
    assert rows_of(
        ranking.with_position(df, ["score", "id"], ["team"]), "id", "position"
    ) == sorted(expected)


def test_top_n_is_exact_for_large_group(many_partitions):
    df = many_partitions.range(20_000).selectExpr(
        "'hot' AS team", "CAST(id AS STRING) AS name", "id * 1D AS total"
    )
    top_n_df = ranking.top_n_with_others(df, ["team"], top_n=2)
    expected = [(1, "19999", 19999), (2, "19998", 19998), (3, None, sum(range(19998)))]
    assert rows_of(top_n_df, "position", "name", "total") == expected


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    rows = [(*make_observation(snapshot, 1, 5), 300_001) for snapshot in (1, 2)] + [
        (*make_observation(2, 1, 6), 1)
    ]
    schema = "snapshot_date date, period date, respondent string, timezone string, type string, value double"
    skewed_df = repeat_rows(
        make_df(spark, f"{schema}, note string, copies bigint", rows), "copies"
    )
    revisions_df = revisions.detect_revisions(skewed_df, [(day(1), day(2))])
    assert rows_of(revisions_df.groupBy("value_old", "value_new").count()) == [
        (5, 6, 300_001)
    ]


@pytest.fixture(scope="module")
def flooded_dir(spark, tmp_path_factory):
    """Write edge-case snapshots with two hot keys: one with duplicate rows and one with distinct values."""
    rows = (
        generate_edge_case_tables()["raw_snapshots"]
        + [make_observation(7, 6, 5, "copies")] * 11_000
    )
    rows += [make_observation(3, 2, value, "values") for value in range(11_000)]
    rows += [
        make_observation(8, 6, 6, "copies"),
        make_observation(7, 2, 1, "values"),
        make_observation(12, 2, 1, "values"),
    ]
    return write_tables(tmp_path_factory.mktemp("flooded"), raw_snapshots=rows)


def test_only_hot_keys_are_isolated(spark, sample, flooded_dir):
    assert (
        split_hot_keys(read_table(spark, sample, "raw_snapshots"), OBSERVATION_KEY)[1]
        is None
    )
    regular_df, hot_df = split_hot_keys(
        read_table(spark, flooded_dir, "raw_snapshots"), OBSERVATION_KEY
    )
    assert regular_df.filter(F.col("respondent").isin("copies", "values")).isEmpty()
    assert 22_003 <= hot_df.count() < 22_100


@pytest.mark.parametrize(
    "name",
    [
        "job_revision_audit",
        "observation_versions",
        "duplicate_key_audit",
        "stream_latest_observations",
    ],
)
def test_results_match_sql_with_hot_keys(spark, flooded_dir, name):
    query = all_queries()[name]
    assert_matches_sql(query(spark, flooded_dir), sql_of(query), flooded_dir)


@pytest.mark.parametrize("tables", ["sample", "flooded_dir"])
def test_revisions_match_sql_when_changed_keys_exceed_broadcast_limit(
    spark, request, monkeypatch, tables
):
    monkeypatch.setattr(revisions, "BROADCAST_ROWS", 0)
    data_dir = request.getfixturevalue(tables)
    query = all_queries()["detect_revisions"]
    assert_matches_sql(query(spark, data_dir), sql_of(query), data_dir)


def test_request_over_many_respondents_counts_each_once(spark, tmp_path):
    series = [
        (str(name), day(number), name * number % 97)
        for name in range(3000)
        for number in (30, 31, 32)
    ]
    request_rows = [(1, None, None), (2, day(31), day(40)), (3, day(31), day(32))]
    data_dir = write_tables(
        tmp_path, respondent_series=series, report_requests=request_rows
    )
    query = reports.filtered_market_share
    assert_matches_sql(query(spark, data_dir), sql_of(query), data_dir)


def test_salted_join_spreads_hot_key_across_partitions_and_preserves_rows(
    many_partitions,
):
    skewed_df = many_partitions.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS name"
    )
    lookup_df = many_partitions.range(2000).selectExpr("id AS name", "id * 2 AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["name"], flood_rows=100)
    assert rows_of(joined_df) == rows_of(skewed_df.join(lookup_df, "name"))
    partition_ids = {
        pid
        for name, pid in joined_df.select("name", F.spark_partition_id()).collect()
        if name == 0
    }
    assert len(partition_ids) > 1


@pytest.fixture
def no_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def rows_per_task(df):
    return [
        count
        for _, count in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def test_identical_requests_are_distributed_across_tasks(no_broadcast):
    requests_df = make_df(
        no_broadcast,
        "report_requests",
        [(n, None, None, None, None, "Daily") for n in range(2000)],
    )
    series_df = make_df(
        no_broadcast, "respondent_series", make_series_rows("A", range(300))
    )
    counts = rows_per_task(requests.trends_per_request(requests_df, series_df))
    assert sum(counts) == 2000 * 300 and max(counts) < sum(counts) / 5


def test_revision_pairs_for_hot_key_are_distributed_across_tasks(
    no_broadcast, monkeypatch
):
    # Each pair represents one row here. Skip row expansion to expose the partitioning of the join itself.
    monkeypatch.setattr(
        "loadledger.operators.skew.repeat_rows",
        lambda df, count_col: df.drop(count_col),
    )
    rows = [
        make_observation(snapshot, 1, value + snapshot / 4)
        for snapshot in (1, 2)
        for value in range(1500)
    ]
    rows += [make_observation(1, 1, 5, "calm"), make_observation(2, 1, 6, "calm")]
    counts = rows_per_task(
        revisions.detect_revisions(
            make_df(no_broadcast, "raw_snapshots", rows), [(day(1), day(2))]
        )
    )
    assert sum(counts) == 1500 * 1500 + 1 and max(counts) < sum(counts) / 5


@pytest.mark.parametrize(
    "name",
    ["job_demand_report", "monthly_market_share", "job_clean_series", "upsert_series"],
)
def test_results_do_not_depend_on_partitions_row_order_or_session_settings(
    many_partitions, tmp_path, name
):
    many_partitions.conf.set("spark.sql.adaptive.enabled", "false")
    many_partitions.conf.set("spark.sql.ansi.enabled", "false")
    many_partitions.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    data_dir = write_tables(
        tmp_path,
        **{table: rows[::-1] for table, rows in generate_edge_case_tables().items()},
    )
    query = all_queries()[name]
    assert_matches_sql(query(many_partitions, data_dir), sql_of(query), data_dir)


def with_read_counter(df):
    """Return an instrumented copy of ``df`` and an accumulator that counts rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_audit_scans_snapshots_twice(spark, store, sample):
    snapshots_df = read_table(spark, sample, "raw_snapshots")
    instrumented_df, rows_read = with_read_counter(snapshots_df)
    assert audit_revisions(store, instrumented_df).count() > 0
    assert rows_read.value == 2 * snapshots_df.count()


def test_pages_are_scanned_and_parsed_once_without_shuffling_payloads(spark, sample):
    pages_df = read_table(spark, sample, "source_pages")
    instrumented_df, rows_read = with_read_counter(pages_df)
    parsed_df = parse_responses(pages_to_responses(instrumented_df, "run_date"))
    assert (
        parsed_df.count() == pages_df.distinct().count()
        and rows_read.value == pages_df.count()
    )
    assert "from_json" not in get_query_plan(parsed_df) and not re.search(
        r"\(\d+\) Exchange", get_query_plan(parsed_df)
    )


@pytest.mark.parametrize("name", ["fetch_source_days", "job_resume_fetch"])
def test_results_match_sql_for_request_with_many_attempts_and_pages(
    spark, tmp_path, name
):
    pages = [page(n, 1, [1, 2], hour=n % 9) for n in range(11_000)]
    pages += [page(-n, n, [1, 2]) for n in range(2, 11_000) if n % 1000]
    data_dir = write_tables(tmp_path, source_pages=pages, feeds=[(1,)])
    query = all_queries()[name]
    assert_matches_sql(query(spark, data_dir), sql_of(query), data_dir)


@pytest.fixture(scope="module")
def many_ranges(tmp_path_factory):
    """Write 1,000 distinct date ranges over all 1,200 respondents (varying ~1,000x in scale) and three timezones."""
    rng, series = random.Random(0), []
    for name in range(1200):
        baseline, start_day = round(rng.lognormvariate(5, 1.5)), rng.choice([1, 1, 40])
        values = (
            baseline * rng.choices([1, 2, 10, -1], [300, 30, 1, 1])[0]
            for _ in range(rng.choice([9, 61, 61]))
        )
        series += make_series_rows(str(name), list(values), start_day)
    ranges = rng.sample(
        [
            (day(start), day(end))
            for end in range(1, 101)
            for start in range(1, end + 1)
        ],
        1000,
    )
    tables = {
        "respondent_series": series,
        "timezone_series": [row for row in series if row[0] in ("0", "1", "2")],
    }
    request_rows = [(request_id, *bounds) for request_id, bounds in enumerate(ranges)]
    return write_tables(
        tmp_path_factory.mktemp("ranges"), report_requests=request_rows, **tables
    )


def test_top_n_over_many_ranges_prunes_candidates(spark, many_ranges, monkeypatch):
    join_counts = []
    original_in_tiles = range_totals._in_tiles

    def in_tiles_spy(packed_df, ranges_df, top_n):
        join_counts.append(packed_df.select("tier").join(ranges_df, "tier").count())
        return original_in_tiles(packed_df, ranges_df, top_n)

    monkeypatch.setattr(range_totals, "_in_tiles", in_tiles_spy)
    query = reports.filtered_market_share
    assert_matches_sql(query(spark, many_ranges), sql_of(query), many_ranges)
    assert 0 < sum(join_counts) < 1000 * 1200 / 10


def test_top_n_index_scans_series_once_for_multiple_range_batches(spark):
    rng = random.Random(1)
    values_by_name = {
        f"{name:03d}": [rng.randint(-1, 4) * 2 ** (name % 9) for _ in range(50)]
        for name in range(120)
    }
    rows = [
        row
        for name, values in values_by_name.items()
        for row in make_series_rows(name, values)
    ]
    instrumented_df, rows_read = with_read_counter(
        make_df(spark, "respondent_series", rows)
    )
    index = range_totals.TopNIndex.of(instrumented_df, "respondent", top_n=3)
    for start, end in ((7, 7), (20, 45)):
        ranges_df = make_df(
            spark,
            "selection int, first_day date, last_day date",
            [(1, day(start), day(end))],
        )
        actual = rows_of(index.totals(ranges_df), "total", "name")
        expected = sorted(
            (-sum(values[start - 1 : end]), name)
            for name, values in values_by_name.items()
        )
        assert (
            sorted((-total, name) for total, name in actual if name)[:3] == expected[:3]
        )
        assert sum(total for total, _ in actual) == -sum(total for total, _ in expected)
    assert rows_read.value == len(rows)


def test_totals_for_many_ranges_over_few_series_are_distributed_across_tasks(
    no_broadcast, many_ranges
):
    query = reports.filtered_region_totals
    assert_matches_sql(query(no_broadcast, many_ranges), sql_of(query), many_ranges)
    requests_df, zones_df = (
        read_table(no_broadcast, many_ranges, name)
        for name in ("report_requests", "timezone_series")
    )
    ranges_df = requests_df.selectExpr(
        "request_id AS selection", "start_date AS first_day", "end_date AS last_day"
    )
    counts = rows_per_task(range_totals.name_totals(ranges_df, zones_df, "timezone"))
    assert max(counts) < sum(counts) / 4


def test_prefix_sum_totals_keep_precision_regardless_of_preceding_values(spark):
    first_values = {"a": 1e15 / 3, "b": 0.7, "c": 1e300}
    rows = [
        row
        for name, value in first_values.items()
        for row in make_series_rows(name, [value, 0.1, 0.2, 0, 5, -5])
    ]
    ranges_df = make_df(
        spark,
        "selection int, first_day date, last_day date",
        [(1, day(2), day(3)), (2, day(4), day(6))],
    )
    totals_df = range_totals.name_totals(
        ranges_df, make_df(spark, "respondent_series", rows), "respondent"
    )
    assert (
        rows_of(totals_df, "selection", "total")
        == [(1, math.fsum([0.1, 0.2]))] * 3 + [(2, 0)] * 3
    )
