"""Test which dates are affected by a batch of readings, using synthetic cities."""

import pytest

from hazecast.streaming import cities
from tests.helpers import day, create_dataframe


@pytest.mark.parametrize("before", [0, 7])
def test_expand_date_ranges_returns_surrounding_dates_without_duplicates(spark, before):
    changed_days_by_city = {
        "Ash": [0, 1, 1, 2, 9, 17, 31, 46, 62, 200],
        "Elm": [1],
        None: [3, 4],
    }
    records = [
        {"city": city, "state": "North", "date": day(n)}
        for city, day_offsets in changed_days_by_city.items()
        for n in day_offsets
    ]
    changed_days_df = create_dataframe(
        spark,
        [*records, {"city": "Ash", "state": "North"}],
        "city string, state string, date date",
    )
    expected = {
        (row["city"], "North", day(offset, row["date"]))
        for row in records
        for offset in range(-before, 8)
    }
    actual = list(
        map(tuple, cities._expand_date_ranges(changed_days_df, before, 7).collect())
    )
    assert len(actual) == len(expected)
    assert set(actual) == expected
