"""Date arithmetic that does not depend on the session time zone."""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def month_diff(start: str, end: str) -> str:
    """Count the month boundaries between two dates; negative if ``end`` precedes ``start``."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def truncate_to_day(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to its date."""
    return f"CAST({timestamp} AS DATE)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the first day of its month."""
    return f"trunc({truncate_to_day(timestamp)}, 'MONTH')"


def to_epoch_seconds(timestamp: str) -> str:
    """Convert a TIMESTAMP_NTZ to exact decimal seconds since the Unix epoch."""
    return f"CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6))"


def from_epoch_seconds(seconds: str) -> str:
    """Convert integer seconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return f"{_EPOCH} + CAST({seconds} AS INTERVAL SECOND)"
