"""Command-line entry point: run one job over a table folder.

    python -m rivulet <job> --data-dir DIR [--output PATH] [--format parquet|csv|json]
                            [--param name=value ...]

Without ``--output`` the result is printed by the executors (one line per
row, as JSON). ``--param`` values are passed to the job as keyword
arguments (integers and booleans are converted). Connection settings, output
folders and work folders are all parameters; nothing is hard-coded.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rivulet.plans import cdc, cdc_streams, connectors, lines, monitoring, readings, streams, text
from rivulet.sinks.console import print_rows

# The jobs this command can run, by name.
JOBS = {
    "event_time_readings": readings.event_time_readings,
    "select_sensor_rows": readings.select_sensor_rows,
    "partition_by_sensor": readings.partition_by_sensor,
    "group_count_avg": readings.group_count_avg,
    "avg_temp_udaf": readings.avg_temp_udaf,
    "hash_code_column": readings.hash_code_column,
    "split_id_lateral": readings.split_id_lateral,
    "running_max_by": readings.running_max_by,
    "running_temperature_sum": readings.running_temperature_sum,
    "parity_running_sum": readings.parity_running_sum,
    "retract_count_avg": readings.retract_count_avg,
    "over_rows_count_avg": readings.over_rows_count_avg,
    "tumble_count_avg": readings.tumble_count_avg,
    "late_rows": readings.late_rows,
    "processing_time_stamp": readings.processing_time_stamp,
    "csv_filter_and_group": readings.csv_filter_and_group,
    "sensor_daily_extremes": readings.sensor_daily_extremes,
    "map_length": lines.map_length,
    "flatmap_fields": lines.flatmap_fields,
    "filter_prefix": lines.filter_prefix,
    "line_length_fields_prefix": lines.line_length_fields_prefix,
    "parse_readings": lines.parse_readings,
    "parse_readings_quarantine": lines.parse_readings_quarantine,
    "lines_tumble_count_avg": lines.lines_tumble_count_avg,
    "read_sensor_csv": lines.read_sensor_csv,
    "udf_row_functions": lines.udf_row_functions,
    "word_count": text.word_count,
    "tokenize_words": text.tokenize_words,
    "cdc_parse_envelope": cdc.cdc_parse_envelope,
    "cdc_table_filter": cdc.cdc_table_filter,
    "cdc_raw_strings": cdc.cdc_raw_strings,
    "cdc_flat_json": cdc.cdc_flat_json,
    "cdc_typed_changelog": cdc.cdc_typed_changelog,
    "cdc_sql_retract": cdc.cdc_sql_retract,
    "cdc_snapshot_then_log": cdc.cdc_snapshot_then_log,
    "cdc_json_change_feed": cdc.cdc_json_change_feed,
    "cdc_current_tags": cdc.cdc_current_tags,
    "cdc_apply_work_orders": cdc.cdc_apply_work_orders,
    "cdc_apply_devices": cdc.cdc_apply_devices,
    "cdc_count_by_state": cdc.cdc_count_by_state,
    "cdc_transactions": cdc.cdc_transactions,
    "cdc_schema_history": cdc.cdc_schema_history,
    "cdc_device_history": cdc.cdc_device_history,
    "cdc_schema_at_change": cdc.cdc_schema_at_change,
    "site_highest_threshold": cdc.site_highest_threshold,
    "cdc_whole_transactions_stream": cdc_streams.cdc_whole_transactions_stream,
    "change_log_source_stream": cdc_streams.change_log_source_stream,
    "cdc_flat_json_stream": cdc_streams.cdc_flat_json_stream,
    "cdc_raw_strings_stream": cdc_streams.cdc_raw_strings_stream,
    "cdc_typed_changelog_stream": cdc_streams.cdc_typed_changelog_stream,
    "cdc_json_change_feed_stream": cdc_streams.cdc_json_change_feed_stream,
    "csv_filter_to_csv": connectors.csv_filter_to_csv,
    "latest_temperature_hash": connectors.latest_temperature_hash,
    "readings_to_search_index": connectors.readings_to_search_index,
    "readings_to_text_topic": connectors.readings_to_text_topic,
    "upsert_latest_temperature": connectors.upsert_latest_temperature,
    "running_max_by_stream": streams.running_max_by_stream,
    "retract_count_avg_stream": streams.retract_count_avg_stream,
    "parity_running_sum_stream": streams.parity_running_sum_stream,
    "running_word_count": streams.running_word_count,
    "running_word_count_of_files": streams.running_word_count_of_files,
    "word_count_of_files": text.word_count_of_files,
    "tumble_count_avg_stream": streams.tumble_count_avg_stream,
    "over_rows_stream": streams.over_rows_stream,
    "upsert_latest_temperature_stream": streams.upsert_latest_temperature_stream,
    "cdc_apply_work_orders_stream": streams.cdc_apply_work_orders_stream,
    "readings_fan_out_stream": streams.readings_fan_out_stream,
    "text_file_echo": streams.text_file_echo,
    "kafka_text_echo": streams.kafka_text_echo,
    "kafka_csv_filter_relay": streams.kafka_csv_filter_relay,
    "kafka_csv_to_jdbc_append": streams.kafka_csv_to_jdbc_append,
    "clean_readings_archive_stream": streams.clean_readings_archive_stream,
    "sensor_activity_periods": monitoring.sensor_activity_periods,
    "sensor_outages": monitoring.sensor_outages,
    "site_hourly_report": monitoring.site_hourly_report,
    "temperature_jump_alerts": monitoring.temperature_jump_alerts,
    "device_threshold_breaches": monitoring.device_threshold_breaches,
    "work_order_bottlenecks": monitoring.work_order_bottlenecks,
    "cdc_lost_changes": monitoring.cdc_lost_changes,
}


def _value(text: str):
    low = text.lower()
    if low in ("true", "false"):
        return low == "true"
    try:
        return int(text)
    except ValueError:
        return text


def parse_args(argv=None):
    ap = argparse.ArgumentParser(prog="rivulet", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("--data-dir", required=True, help="folder holding <table>.parquet files")
    ap.add_argument("--output", help="write the result to this new folder instead of printing it")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ap.add_argument("--param", action="append", default=[], help="job keyword argument name=value")
    return ap.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"rivulet-{args.job}").getOrCreate()
    kwargs = dict(p.split("=", 1) for p in args.param)
    df = JOBS[args.job](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.output:
        df.write.format(args.format).save(args.output)
    else:
        print_rows(df.select(F.to_json(F.struct(*df.columns)).alias("value")), label=args.job)


if __name__ == "__main__":
    main()

