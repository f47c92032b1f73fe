"""Column expressions that validate and type the text fields of API responses.

Each parser returns a pair ``(value, error)`` of Column expressions: the typed
value, NULL when the text is unusable, and a short reason, NULL when it is
fine. They are built only from Spark built-ins, so they run inside whole-stage
codegen, and they give the same answer under any session time zone and with
ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII digits, leading zeros allowed.
COUNTER_PATTERN = r"^[0-9]+\z"

# Exactly YYYY-MM-DDTHH:MM:SSZ in ASCII digits: no fraction, no offset.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# ISO-8601 durations in weeks, days, hours, minutes and seconds. Months and
# years have no fixed length and are rejected. At least one component must be
# present, T must be followed by one, and only seconds may carry a fraction.
DURATION_PATTERN = (
    r"^P(?=[0-9]|T[0-9])(?:([0-9]+)W)?(?:([0-9]+)D)?"
    r"(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.[0-9]+)?S)?)?\z"
)
# Seconds per week, day, hour, minute and second, in the pattern's group order.
DURATION_WEIGHTS = (604800, 86400, 3600, 60, 1)


def parse_counter(raw: Column, name: str, required: bool) -> tuple[Column, Column]:
    """A counter text as a 64-bit integer.

    Absent (or JSON null) optional counters become 0; absent required ones are
    an error. Any text other than plain ASCII digits within the BIGINT range is
    malformed, for optional counters too.
    """
    value = raw.try_cast("bigint")
    ok = raw.rlike(COUNTER_PATTERN) & value.isNotNull()
    if required:
        error = F.when(raw.isNull(), F.lit(f"{name} missing")).when(
            ~ok, F.lit(f"{name} malformed")
        )
        return F.when(ok, value), error
    error = F.when(raw.isNotNull() & ~ok, F.lit(f"{name} malformed"))
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).when(ok, value), error


def parse_timestamp(raw: Column, name: str) -> tuple[Column, Column]:
    """``YYYY-MM-DDTHH:MM:SSZ`` as the same wall-clock time without a zone.

    The cast to TIMESTAMP_NTZ never consults the session time zone, so
    ``2022-03-13T02:30:00Z`` stays 02:30 even where that hour does not exist
    locally. Impossible dates such as 30 February fail the cast.
    """
    shaped = raw.rlike(TIMESTAMP_PATTERN)
    value = F.when(shaped, F.substring(raw, 1, 19).try_cast("timestamp_ntz"))
    error = F.when(raw.isNull(), F.lit(f"{name} missing")).when(
        value.isNull(), F.lit(f"{name} malformed")
    )
    return value, error


def parse_duration(raw: Column, name: str) -> tuple[Column, Column]:
    """An ISO-8601 duration as whole seconds, dropping any fraction."""
    shaped = raw.rlike(DURATION_PATTERN)
    total = F.lit(0).cast("bigint")
    for group, weight in enumerate(DURATION_WEIGHTS, start=1):
        part = F.regexp_extract(raw, DURATION_PATTERN, group)
        amount = F.when(part == "", F.lit(0).cast("bigint")).otherwise(part.try_cast("bigint"))
        # try_* arithmetic gives NULL instead of wrapping or raising on overflow.
        total = F.try_add(total, F.try_multiply(amount, F.lit(weight).cast("bigint")))
    value = F.when(shaped, total)
    error = F.when(raw.isNull(), F.lit(f"{name} missing")).when(
        value.isNull(), F.lit(f"{name} malformed")
    )
    return value, error


def first_error(*errors: Column) -> Column:
    """The first non-NULL reason, or NULL when every check passed."""
    return F.coalesce(*errors) if len(errors) > 1 else errors[0]


def required_text(raw: Column, name: str) -> Column:
    """Error reason for a text field that must be present and not JSON null."""
    return F.when(raw.isNull(), F.lit(f"{name} missing"))
