import os

import pytest

from tallyworks.plans import edits, events
from tests.oracle import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (edits.user_bytes_per_window, edits.USER_BYTES_PER_WINDOW_SQL),
    (edits.edit_summary_lines, edits.EDIT_SUMMARY_LINES_SQL),
    (edits.grouped_byte_sum, edits.GROUPED_BYTE_SUM_SQL),
    (edits.running_user_bytes, edits.RUNNING_USER_BYTES_SQL),
    (edits.describe_columns, edits.DESCRIBE_COLUMNS_SQL),
    (events.parse_event_lines, events.PARSE_EVENT_LINES_SQL),
    (events.timed_line_rejects, events.TIMED_LINE_REJECTS_SQL),
    (events.format_epoch_millis, events.FORMAT_EPOCH_MILLIS_SQL),
    (events.watermark_audit, events.WATERMARK_AUDIT_SQL),
    (events.late_event_report, events.LATE_EVENT_REPORT_SQL),
    (events.late_rate_per_code, events.LATE_RATE_PER_CODE_SQL),
    (events.late_rate_per_code_stream, events.LATE_RATE_PER_CODE_SQL),
    (events.event_window_summary, events.EVENT_WINDOW_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))
