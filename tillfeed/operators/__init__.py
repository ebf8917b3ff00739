"""Table operators: envelope, decode, rejects, upsert, export."""

from tillfeed.operators.clean import cast_columns, round_columns, scale_columns, trim_columns, with_stamp
from tillfeed.operators.decode import decode, split_fields
from tillfeed.operators.envelope import split_envelope, with_envelope
from tillfeed.operators.export import export_csv, read_export, read_export_lines
from tillfeed.operators.records import (
    decode_lines,
    decode_messages,
    decoded_bodies,
    distinct_positions,
    latest_records,
)
from tillfeed.operators.rejects import apply_policy, fill_defaults, require_valid, split_rejects
from tillfeed.operators.upsert import latest_per_key, upsert

__all__ = [
    "apply_policy", "cast_columns", "round_columns", "scale_columns", "trim_columns", "with_stamp",
    "decode", "decode_lines", "decode_messages", "decoded_bodies", "distinct_positions", "latest_records",
    "export_csv", "fill_defaults", "latest_per_key", "read_export", "read_export_lines",
    "require_valid", "split_envelope", "split_fields", "split_rejects", "upsert",
    "with_envelope",
]
