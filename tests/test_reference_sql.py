"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from lanewatch.plans import audits, columns, dashboard, feed, files, state
from reference import compare, duckdb_tables

CASES = {
    "noon_alias": (columns.noon_alias, columns.NOON_ALIAS_SQL),
    "extract_clock_zone": (columns.extract_clock_zone, columns.EXTRACT_CLOCK_ZONE_SQL),
    "repair_zero_hour": (columns.repair_zero_hour, columns.REPAIR_ZERO_HOUR_SQL),
    "parse_clock": (columns.parse_clock, columns.PARSE_CLOCK_SQL),
    "zone_lookup": (columns.zone_lookup, columns.ZONE_LOOKUP_SQL),
    "to_mountain_time": (columns.to_mountain_time, columns.TO_MOUNTAIN_TIME_SQL),
    "hour_of_day": (columns.hour_of_day, columns.HOUR_OF_DAY_SQL),
    "normalize_key": (columns.normalize_key, columns.NORMALIZE_KEY_SQL),
    "coerce_int": (columns.coerce_int, columns.COERCE_INT_SQL),
    "non_blank": (columns.non_blank, columns.NON_BLANK_SQL),
    "empty_to_null": (columns.empty_to_null, columns.EMPTY_TO_NULL_SQL),
    "normalize_lanes": (columns.normalize_lanes, columns.NORMALIZE_LANES_SQL),
    "filter_named_crossings": (columns.filter_named_crossings, columns.FILTER_NAMED_CROSSINGS_SQL),
    "filter_null_or_range": (columns.filter_null_or_range, columns.FILTER_NULL_OR_RANGE_SQL),
    "first_non_empty": (columns.first_non_empty, columns.FIRST_NON_EMPTY_SQL),
    "hourly_delay_profile": (dashboard.hourly_delay_profile, dashboard.HOURLY_DELAY_PROFILE_SQL),
    "midnight_delay_profile": (dashboard.midnight_delay_profile, dashboard.MIDNIGHT_DELAY_PROFILE_SQL),
    "delay_visual_totals": (dashboard.delay_visual_totals, dashboard.DELAY_VISUAL_TOTALS_SQL),
    "ordered_profile": (dashboard.ordered_profile, dashboard.ORDERED_PROFILE_SQL),
    "delay_profile_all_crossings": (dashboard.delay_profile_all_crossings,
                                    dashboard.DELAY_PROFILE_ALL_CROSSINGS_SQL),
    "filter_domains": (dashboard.filter_domains, dashboard.FILTER_DOMAINS_SQL),
    "border_daily_totals": (dashboard.border_daily_totals, dashboard.BORDER_DAILY_TOTALS_SQL),
    "lane_status_mix": (dashboard.lane_status_mix, dashboard.LANE_STATUS_MIX_SQL),
    "daily_top_delays": (dashboard.daily_top_delays, dashboard.DAILY_TOP_DELAYS_SQL),
    "weekday_hour_delay": (dashboard.weekday_hour_delay, dashboard.WEEKDAY_HOUR_DELAY_SQL),
    "open_lane_utilization": (dashboard.open_lane_utilization, dashboard.OPEN_LANE_UTILIZATION_SQL),
    "reading_staleness": (dashboard.reading_staleness, dashboard.READING_STALENESS_SQL),
    "lane_closure_episodes": (dashboard.lane_closure_episodes, dashboard.LANE_CLOSURE_EPISODES_SQL),
    "lane_state_as_of": (dashboard.lane_state_as_of, dashboard.LANE_STATE_AS_OF_SQL),
    "reading_gaps": (dashboard.reading_gaps, dashboard.READING_GAPS_SQL),
    "notice_timeline": (dashboard.notice_timeline, dashboard.NOTICE_TIMELINE_SQL),
    "late_pull_report": (audits.late_pull_report, audits.LATE_PULL_REPORT_SQL),
    "redelivered_pull_dedup": (audits.redelivered_pull_dedup, audits.REDELIVERED_PULL_DEDUP_SQL),
    "history_duplicate_audit": (audits.history_duplicate_audit, audits.HISTORY_DUPLICATE_AUDIT_SQL),
    "unmatched_ports_report": (audits.unmatched_ports_report, audits.UNMATCHED_PORTS_REPORT_SQL),
    "port_dimension_duplicates": (audits.port_dimension_duplicates, audits.PORT_DIMENSION_DUPLICATES_SQL),
    "crossing_name_spellings": (audits.crossing_name_spellings, audits.CROSSING_NAME_SPELLINGS_SQL),
    "snapshot_completeness": (audits.snapshot_completeness, audits.SNAPSHOT_COMPLETENESS_SQL),
    "unparsed_update_times": (audits.unparsed_update_times, audits.UNPARSED_UPDATE_TIMES_SQL),
    "table_scan": (feed.table_scan, feed.TABLE_SCAN_SQL),
    "attach_port_ids": (state.attach_port_ids, state.ATTACH_PORT_IDS_SQL),
    "filter_resolved_ports": (state.filter_resolved_ports, state.FILTER_RESOLVED_PORTS_SQL),
    "attach_crossing_group_ids": (state.attach_crossing_group_ids, state.ATTACH_CROSSING_GROUP_IDS_SQL),
    "lane_merge_key": (columns.lane_merge_key, state.LANE_MERGE_KEY_SQL),
    "match_lane_keys": (state.match_lane_keys, state.MATCH_LANE_KEYS_SQL),
    "build_crossing_groups": (state.build_crossing_groups, state.BUILD_CROSSING_GROUPS_SQL),
    "match_crossing_groups": (state.match_crossing_groups, state.MATCH_CROSSING_GROUPS_SQL),
    "upsert_crossing_groups": (state.upsert_crossing_groups, state.UPSERT_CROSSING_GROUPS_SQL),
    "groups_from_history": (state.groups_from_history, state.GROUPS_FROM_HISTORY_SQL),
    "merge_lanes": (state.merge_lanes, state.MERGE_LANES_SQL),
    "lane_merge_audit": (state.lane_merge_audit, state.LANE_MERGE_AUDIT_SQL),
    "merge_lanes_legacy": (state.merge_lanes_legacy, state.MERGE_LANES_LEGACY_SQL),
    "clear_redundant_notices": (state.clear_redundant_notices, state.CLEAR_REDUNDANT_NOTICES_SQL),
    "history_dedup": (files.history_dedup, files.HISTORY_DEDUP_SQL),
}


TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duckdb_tables(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, table_set, name):
    tables, duck = table_set
    job, sql = CASES[name]
    spark_rows, duck_rows = compare(job(spark, tables), duck, sql)
    assert len(spark_rows) == len(duck_rows)
    if spark_rows != duck_rows:
        diff = [(a, b) for a, b in zip(spark_rows, duck_rows) if a != b][:3]
        pytest.fail(f"{name}: first differences {diff}")
