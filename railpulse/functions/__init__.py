"""Column expressions: each function takes and returns ``Column`` objects
and compiles to built-in Spark expressions (no Python evaluation)."""

from railpulse.functions.parsing import (
    lenient_int, parse_minutes, is_parseable_number, iso_utc_timestamp,
    advisory_local_time, feed_local_time, unwrap_text, parse_payload, encode_payload,
    snapshot_name,
)
from railpulse.functions.classify import (
    delay_minutes, is_delayed, delay_category, count_delayed,
    round_half_up, round_half_even, round_metric, color_code, line_hex, category_hex,
    kpi_labels, ingestion_date, ingestion_hour,
)
