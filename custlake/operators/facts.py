"""Clean views of fact tables that may be delivered more than once.

Daily rows repeat as exact copies of one (account, day); contacts repeat as
copies of one contact id; feed messages repeat as copies of one event id.
Each view keeps one row per natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_days(daily: DataFrame) -> DataFrame:
    return daily.dropDuplicates(["account_id", "usage_date"])


def distinct_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.dropDuplicates(["contact_id"])


def distinct_events(events: DataFrame) -> DataFrame:
    """Events are dealt out by id first, as rows with nested columns would otherwise be sorted in the tasks that read whole files."""
    return events.repartition("event_id").dropDuplicates(["event_id"])
