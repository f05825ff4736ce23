"""Data quality monitors detect faults injected into synthetic loads."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.compare import run_duckdb_query
from tests.made_up import EARLY, collect_sorted_rows, write_source
from tillhouse.quality.arrivals import find_duplicate_loads
from tillhouse.quality.values import city_spellings, value_drift

NIGHTLY_LOAD_TIMES = [EARLY + timedelta(days=days) for days in range(20)]


def test_value_drift_flags_only_loads_with_rescaled_or_null_amounts(spark, tmp_path):
    rng = random.Random(4)
    faults = {
        NIGHTLY_LOAD_TIMES[15]: lambda amount: amount * 100,
        NIGHTLY_LOAD_TIMES[19]: lambda amount: rng.choice([amount, None]),
    }
    payments = [
        (1, 1, faults.get(load_time, float)(rng.lognormvariate(3, 1)), load_time)
        for load_time in NIGHTLY_LOAD_TIMES
        for _ in range(200)
    ]
    drifted_df = value_drift(spark, write_source(tmp_path, payments=payments)).filter(
        "drifted"
    )
    assert collect_sorted_rows(drifted_df.select("load_date")) == [
        (load_time.date(),) for load_time in faults
    ]


def test_load_is_duplicate_only_if_it_contains_previous_load(spark, tmp_path):
    keys_per_load = [[1, 2, 2], [1, 2, 3], [4], [1, 2, 3]]
    payments = [
        (key, None, 5.0, load_time)
        for load_time, keys in zip(NIGHTLY_LOAD_TIMES, keys_per_load)
        for key in keys
    ]
    actual = collect_sorted_rows(
        find_duplicate_loads(spark, write_source(tmp_path, payments=payments))
    )
    assert [row[2:] for row in actual] == [
        (2, 0, 0, False),
        (3, 2, 2, True),
        (1, 0, 0, False),
        (3, 3, 0, False),
    ]


@pytest.mark.parametrize("name", ["generated", "messy"])
def test_city_spellings_match_python_reference(request, spark, name):
    source = request.getfixturevalue(name)
    spellings_by_city = defaultdict(Counter)
    for city in run_duckdb_query(
        "WITH $layers FROM dim_customers WHERE city IS NOT NULL", source
    )["city"].to_pylist():
        spellings_by_city[
            unicodedata.normalize("NFC", " ".join(city.split())).casefold()
        ][city] += 1
    expected = [
        (
            city,
            customer_count,
            min(counts, key=lambda spelling: (-counts[spelling], spelling)),
            len(counts),
            counts.total(),
        )
        for counts in spellings_by_city.values()
        for city, customer_count in counts.items()
    ]
    assert collect_sorted_rows(city_spellings(spark, source)) == sorted(expected)
