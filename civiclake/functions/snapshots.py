"""Build and parse snapshot file names: ``raw_data/FEED/FEED_YYYYMMDD_HHMMSS.json``.

The timestamp is the fetch time, so each feed's file names sort chronologically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.functions.columns import ColumnOrName, as_column

ARCHIVE_FOLDER = "raw_data"

_TIMESTAMP_PATTERN = r"\d{8}_\d{6}"
_TIMESTAMP_FIELDS_PATTERN = r"(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def snapshot_file_name(feed: ColumnOrName, fetched_at: ColumnOrName) -> Column:
    """Build a snapshot's archive path from its feed and fetch time, truncated to the second."""
    truncated_time = F.substring_index(as_column(fetched_at).cast("string"), ".", 1)
    timestamp = F.translate(truncated_time, " -:", "_")
    return F.format_string(f"{ARCHIVE_FOLDER}/%s/%s_%s.json", feed, feed, timestamp)


def snapshot_time(file_name: ColumnOrName = "source_file_name") -> Column:
    """Parse the timestamp in a file name as ``timestamp_ntz``; null if missing or invalid."""
    timestamp = F.regexp_extract(file_name, _TIMESTAMP_PATTERN, 0)
    return F.regexp_replace(
        timestamp, _TIMESTAMP_FIELDS_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
