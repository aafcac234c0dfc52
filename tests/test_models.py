"""Tests for the models: held-out performance against simple baselines, data leakage and sparse input."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from claimloom.models import queries, risk, volume
from claimloom.sources.tables import TableFolder
from tests.support import connect_duckdb, create_dataframe, collect_sorted_rows

LABELED_KEYS_SQL = """(
    SELECT result_key_id, c.repriced_network, received_date,
        NOT coalesce(bool_or(k.provider_network_id = n.provider_network_id), false) AS is_wrong
    FROM result_key k JOIN claim_line USING (claim_procedure_id) JOIN claim c USING (claim_id)
    JOIN (SELECT provider_network_id, unnest(network_map) AS e FROM provider_network) n
        ON e.repriced_network = c.repriced_network
    GROUP BY ALL
)"""

PRICED_POSTINGS_SQL = """(
    FROM result_amount JOIN claim_line USING (claim_procedure_id)
    WHERE active AND plan_iteration_index = 1 AND NOT is_capitated AND contract_amount > 0 AND billed_amount > 0
)"""


def compute_roc_auc(scores, labels):
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def assert_beats_label_rate_baseline(
    scored_df, data_dir, examples_sql, join_key, label_column
):
    baseline = connect_duckdb(data_dir).sql(f"""
        SELECT {join_key}, avg({label_column}::INT) FILTER (received_date < '2025-10-01') OVER (PARTITION BY repriced_network)
            AS rate
        FROM {examples_sql}""")
    scored_pdf = scored_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    labeled_pdf = scored_pdf.dropna().merge(baseline.df(), on=join_key)
    labels = labeled_pdf[label_column].astype(bool)
    assert (
        compute_roc_auc(labeled_pdf.risk, labels)
        > compute_roc_auc(labeled_pdf.rate, labels)
        > 0.5
    )


def test_risk_model_treats_null_as_category_and_does_not_leak_labels(spark):
    schema = "kind string, bad boolean"
    train_df = create_dataframe(
        spark, schema, [(None, True)] * 40 + [("safe", False)] * 40
    )
    test_df = create_dataframe(
        spark, schema, [("new", False), ("new", True), ("safe", True), (None, False)]
    )
    unseen_negative_risk, unseen_positive_risk, safe_risk, null_risk = (
        row[2]
        for row in collect_sorted_rows(
            risk.with_risk(train_df, test_df, "bad", ["kind"])
        )
    )
    assert 0 < safe_risk < unseen_negative_risk == unseen_positive_risk < null_risk < 1


def test_forecast_week_actuals_do_not_leak_into_forecast(spark, small_tables):
    start = datetime(2025, 10, 24)
    events_df = TableFolder(spark, small_tables)["command_event"]
    hourly_df = volume.count_hourly_commands(
        events_df, start - timedelta(weeks=12), start + timedelta(days=7)
    )
    spiked_df = hourly_df.withColumn(
        "actual", F.expr("if(hour_start >= TIMESTAMP_NTZ '2025-10-24', 999, actual)")
    )
    baseline_forecast, spiked_forecast = (
        collect_sorted_rows(volume.with_forecast(df, start).drop("actual"))
        for df in (hourly_df, spiked_df)
    )
    assert baseline_forecast == spiked_forecast


def test_forecast_is_robust_to_short_history_and_outlier_day(spark):
    start = datetime(2025, 10, 24)

    def get_baseline_count(hour):
        return 6 if hour.weekday() < 5 and hour.hour in (8, 9) else 0

    def get_actual_count(hour):
        if hour < start - timedelta(weeks=3):
            return 0
        return get_baseline_count(hour) * (
            50 if hour.date() == date(2025, 10, 14) else 1
        )

    hours = [start + timedelta(hours=offset) for offset in range(-12 * 168, 168)]
    hourly_df = create_dataframe(
        spark,
        "hour_start timestamp_ntz, actual bigint",
        [(hour, get_actual_count(hour)) for hour in hours],
    )
    forecast = collect_sorted_rows(
        volume.with_forecast(hourly_df, start), "hour_start", "forecast"
    )
    assert forecast == [(hour, get_baseline_count(hour)) for hour in hours[-168:]]
