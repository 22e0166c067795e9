"""Default date parameters for the queries."""

from datetime import UTC, date, datetime

from ordermart.plans.mart import Mart, StoredMart

ARCHIVE_DAY = date(2025, 11, 15)
FIRST_REPORT_DAY = date(2024, 1, 1)
START_OF_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
MIDDLE_OF_YEAR = datetime(2025, 7, 1, tzinfo=UTC)
START_OF_MONTH = datetime(2025, 11, 1, tzinfo=UTC)
NEW_FIELDS_FROM = datetime(2025, 3, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 8, 1, tzinfo=UTC)


def get_report_date(mart: Mart) -> date:
    """Return the current UTC date for a live warehouse, or a fixed date for an archive so its reports are reproducible."""
    return datetime.now(UTC).date() if isinstance(mart, StoredMart) else ARCHIVE_DAY
