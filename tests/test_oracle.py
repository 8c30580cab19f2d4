"""Queries compared with DuckDB SQL that states their result."""

import pytest

from helpers import canon, duck_rows, spark_rows
from logspark.plans import label, logs, mine

CASES = {
    "count_by_key": (logs.count_by_key, logs.ROWS_PER_HOST_SQL),
    "strip_segment_code": (logs.strip_segment_code, logs.SEGMENT_STRIPPED_SQL),
    "valid_time_rows": (logs.valid_time_rows, logs.DATED_ROWS_SQL),
    "day_partition": (logs.day_partition, logs.EVENT_DAY_SQL),
    "route_by_label": (label.route_by_label, label.ROUTE_COUNTS_SQL),
    "feature_members": (label.feature_members, label.FEATURE_MEMBERS_SQL),
    "feature_index": (label.feature_index, label.FEATURE_INDEX_SQL),
    "copy_table": (label.copy_table, label.FEATURE_COPY_SQL),
    "export_table_text": (label.export_table_text, label.LABELLED_TEXT_SQL),
    "ip_partition_filter": (label.ip_partition_filter, label.BUSIEST_HOST_WEEK_SQL),
    "read_alarm_text": (mine.read_alarm_text, mine.ALARM_TEXT_FIELDS_SQL),
    "load_alarms": (mine.load_alarms, mine.ALARM_ROWS_SQL),
    "distinct_alarm_labels": (mine.distinct_alarm_labels, mine.ALARM_CODES_PER_HOST_SQL),
    "merged_timeline": (mine.merged_timeline, mine.MERGED_EVENTS_SQL),
    "sliding_transactions": (mine.sliding_transactions, mine.SLIDING_WINDOWS_SQL),
    "tumbling_transactions": (mine.tumbling_transactions, mine.TUMBLING_WINDOWS_SQL),
    "read_transactions": (mine.read_transactions, mine.BASKETS_SQL),
    "frequent_items": (mine.frequent_items, mine.BASKET_ITEM_RANKS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    import os
    data_dir = os.path.join(data_root, folder)
    query, sql = CASES[name]
    got = canon(spark_rows(query(spark, data_dir)))
    want = canon(duck_rows(data_dir, sql))
    assert len(got) == len(want)
    assert got == want
