"""Report tests using synthetic logs small enough to verify by hand."""

from datetime import date

from playmart.plans import quality
from tests.samples import SATURDAY, catalog, log, make_play, record


def test_reconciliation_counts_facts_by_event_date(spark):
    daily_df = quality.reconciliation(
        log(spark, make_play(ts=-500)), catalog(spark, record())
    )
    assert daily_df.collect() == [(date(1969, 12, 31), 1, 1, 0, 1, 1.0)]


def test_lateness_thresholds_are_exclusive(spark):
    noon = SATURDAY + 43_200_000
    events_df = log(
        spark,
        *(make_play(ts=noon - delay_ms) for delay_ms in (0, 60_000, 60_001, 3_600_000)),
        make_play(ts=None),
    )
    assert quality.arrival_lateness(events_df).collect() == [
        (date(2024, 12, 28), 4, 2, 0, 0, 3_600_000)
    ]
