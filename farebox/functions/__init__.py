"""Column expressions used inside the table jobs; all evaluate JVM-side."""

from farebox.functions.columns import (
    base_id, canonical_text, decode, fingerprint_of, elapsed_hours, lenient_int, minute_boundaries, money,
    month_bounds, month_labels, month_start_date, ntz, row_fingerprint, strip_timezone, surrogate_key,
    text_of, time_bucket, window_filter,
)
