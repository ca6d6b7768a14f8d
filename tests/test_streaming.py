"""Streams: exactly-once across restarts, tailing, expired input, stream equals batch."""

from gustline.plans import reports
from gustline.plans.messages import decode_messages
from gustline.sources.tables import read_signals_table
from gustline.streaming import live
from gustline.streaming.common import AVAILABLE_NOW, latest_version, run_to_end, stream_table
from gustline.streaming.ingest import ingest_signals, ingest_signals_with_quarantine
from gustline.sinks.tables import stream_versions
from tests.compare import assert_same_rows, spark_rows


def _messages(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/topic_messages.parquet").where("topic = 'turbine-signals'")


def _publish(df, folder, parts=2):
    df.repartition(parts).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_restart_lands_every_message_once(spark, data_dir, scratch):
    msgs = _messages(spark, data_dir)
    first, rest = msgs.where("offset % 3 = 0"), msgs.where("offset % 3 <> 0")
    topic, table, ck = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ck"
    _publish(first, topic)
    run_to_end(ingest_signals(spark, topic, table, ck, starting="earliest", trigger=AVAILABLE_NOW), 300)
    assert read_signals_table(spark, table).count() == first.count()
    _publish(rest, topic, 3)
    q = ingest_signals(spark, topic, table, ck, starting="earliest", trigger={"processingTime": "1 second"},
                       max_files_per_trigger=1)
    q.awaitTermination(2)
    q.stop()
    run_to_end(ingest_signals(spark, topic, table, ck, starting="earliest", trigger=AVAILABLE_NOW), 300)
    run_to_end(ingest_signals(spark, topic, table, ck, starting="earliest", trigger=AVAILABLE_NOW), 300)
    assert _rows(read_signals_table(spark, table)) == _rows(decode_messages(msgs))


def test_tail_skips_what_the_topic_held_at_first_start(spark, data_dir, scratch):
    msgs = _messages(spark, data_dir)
    old, new = msgs.where("offset < 5"), msgs.where("offset >= 5")
    topic, table, ck = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ck"
    _publish(old, topic)
    run_to_end(ingest_signals(spark, topic, table, ck, trigger=AVAILABLE_NOW), 300)
    assert read_signals_table(spark, table).count() == 0
    _publish(new, topic)
    run_to_end(ingest_signals(spark, topic, table, ck, trigger=AVAILABLE_NOW), 300)
    assert _rows(read_signals_table(spark, table)) == _rows(decode_messages(new))


def test_once_per_payload_survives_restart(spark, data_dir, scratch):
    msgs = _messages(spark, data_dir)
    topic, table, ck = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ck"
    _publish(msgs, topic)
    run_to_end(ingest_signals(spark, topic, table, ck, starting="earliest", once_per_payload=True,
                              trigger=AVAILABLE_NOW), 300)
    _publish(msgs.limit(10), topic, 1)
    run_to_end(ingest_signals(spark, topic, table, ck, starting="earliest", once_per_payload=True,
                              trigger=AVAILABLE_NOW), 300)
    assert read_signals_table(spark, table).count() == msgs.select("value").distinct().count()


def test_quarantine_accounts_for_every_message(spark, data_dir, scratch):
    msgs = _messages(spark, data_dir)
    topic = f"{scratch}/topic"
    _publish(msgs, topic)
    for q in ingest_signals_with_quarantine(spark, topic, f"{scratch}/table", f"{scratch}/quarantine",
                                            f"{scratch}/ck", trigger=AVAILABLE_NOW):
        run_to_end(q, 300)
    landed = read_signals_table(spark, f"{scratch}/table").count()
    held = spark.read.parquet(f"{scratch}/quarantine").count()
    assert landed + held == msgs.count() and held > 0


def test_live_reports_equal_batch_reports(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001/signal_records.parquet"
    table = spark.read.parquet(src)
    folder = f"{scratch}/table"
    # Split by producer run: the later runs resend readings whose times the first part already holds.
    table.where("create_ts < '2018-07-01' OR create_ts IS NULL").repartition(2).write.parquet(folder)
    hourly = stream_versions(live.live_hourly_signal_average(stream_table(spark, folder)),
                             f"{scratch}/hourly", f"{scratch}/ck_h", trigger=AVAILABLE_NOW)
    daily = live.start_daily_distinct_timestamps(stream_table(spark, folder), f"{scratch}/daily",
                                                 f"{scratch}/ck_d", trigger=AVAILABLE_NOW)
    run_to_end(hourly, 300), run_to_end(daily, 300)
    later = table.where("create_ts >= '2018-07-01'")
    assert later.join(table.where("create_ts < '2018-07-01'"), "signal_ts", "left_semi").count() > 0
    later.repartition(3).write.mode("append").parquet(folder)
    run_to_end(stream_versions(live.live_hourly_signal_average(stream_table(spark, folder)), f"{scratch}/hourly",
                               f"{scratch}/ck_h", trigger=AVAILABLE_NOW), 300)
    run_to_end(live.start_daily_distinct_timestamps(stream_table(spark, folder, max_files_per_trigger=1),
                                                    f"{scratch}/daily", f"{scratch}/ck_d", trigger=AVAILABLE_NOW), 300)
    for name, report in [("hourly", reports.hourly_signal_average), ("daily", reports.daily_distinct_timestamps)]:
        got = latest_version(spark, f"{scratch}/{name}").select(*report(table).columns)
        assert_same_rows(spark_rows(got), spark_rows(report(table)), name)


def test_approximate_distinct_is_close_and_exact_when_small(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/signal_records.parquet")
    exact = reports.daily_distinct_timestamps(table).withColumnRenamed("Distinct", "exact")
    approx = reports.approx_daily_distinct_timestamps(table.union(table))
    joined = exact.join(approx, exact.signal_date.eqNullSafe(approx.signal_date), "full").collect()
    assert len(joined) == exact.count()
    for r in joined:
        if r.exact <= 10:
            assert r.Distinct == r.exact
        else:
            assert abs(r.Distinct - r.exact) <= 0.05 * r.exact
    tiny = table.where("signal_ts < '2018-01-01 01:00:00'")
    exact_tiny = {tuple(r) for r in reports.daily_distinct_timestamps(tiny).collect()}
    assert {tuple(r) for r in reports.approx_daily_distinct_timestamps(tiny).collect()} == exact_tiny


def test_date_partitioned_table_reads_back_and_prunes(spark, data_dir, scratch):
    msgs = _messages(spark, data_dir)
    topic, table, ck = f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ck"
    _publish(msgs, topic)
    run_to_end(ingest_signals(spark, topic, table, ck, starting="earliest", trigger=AVAILABLE_NOW,
                              partition_by=["signal_date"]), 300)
    landed = read_signals_table(spark, table)
    assert _rows(landed) == _rows(decode_messages(msgs))
    june = reports.hourly_signal_average(landed.where("signal_date BETWEEN '2018-06-01' AND '2018-06-30'"))
    plan = june._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PartitionFilters: [isnotnull(signal_date" in plan
