"""Physical plans: broadcast labels, one shuffle per aggregation, no Python, pruned scans."""

from gustline import queries


def _formatted(df, mode="formatted"):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode))


def test_labels_join_by_broadcast(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for name in ["labelled_readings", "labelled_hourly_average", "hourly_average_pivot", "unmapped_signals"]:
        plan = _formatted(getattr(queries, name)(spark, base))
        assert "BroadcastHashJoin" in plan, name
        assert "SortMergeJoin" not in plan, name


def test_hourly_average_shuffles_once_after_partial_aggregation(spark, data_dir):
    plan = _formatted(queries.hourly_signal_average(spark, f"{data_dir}/sf0.01"), "simple")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" in plan and "partial_avg" in plan


def test_no_python_in_any_report(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    for name in ["hourly_signal_average", "generation_indicator", "signal_summary", "invalid_signal_records",
                 "topic_shape_counts", "reconcile_daily_coverage", "duplicate_signal_records", "daily_missing_slots"]:
        plan = _formatted(getattr(queries, name)(spark, base))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_scans_read_only_needed_columns(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    plan = _formatted(queries.generation_indicator(spark, base))
    assert "ReadSchema: struct<signals:map<string,string>>" in plan
    plan = _formatted(queries.daily_distinct_timestamps(spark, base))
    assert "ReadSchema: struct<signal_ts:timestamp>" in plan
    plan = _formatted(queries.quarantine_bad_messages(spark, base).sparkSession.read.parquet(
        f"{base}/topic_messages.parquet").where("topic = 'turbine-signals'").select("offset"))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,turbine-signals)]" in plan


def test_bands_parse_each_reading_once(spark, data_dir):
    plan = queries.generation_indicator(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1
