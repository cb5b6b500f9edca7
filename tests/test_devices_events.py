"""Device and event batch jobs against DuckDB statements, brute force and quality bounds."""

import collections

import pytest

from orchard.operators.correlation import t_two_sided_p
from orchard.plans import devices, events
from tests.conftest import check_against_sql, duck, odd_dir

CASES = [
    (devices.device_reading_profile, devices.DEVICE_READING_PROFILE_SQL),
    (devices.acceleration_outliers, devices.ACCELERATION_OUTLIERS_SQL),
    (devices.acceleration_scaling, devices.ACCELERATION_SCALING_SQL),
    (events.event_props_extract, events.EVENT_PROPS_EXTRACT_SQL),
    (events.pairwise_spearman, events.PAIRWISE_SPEARMAN_SQL),
    (events.rank_product, events.RANK_PRODUCT_SQL),
    (events.user_state_versions, events.USER_STATE_VERSIONS_SQL),
    (events.user_state_lookup, events.USER_STATE_LOOKUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in [tiny_dir] + ([odd_dir()] if odd_dir() else []):
        check_against_sql(spark, query, sql, folder)


def test_pearson_r_and_p(spark, tiny_dir):
    for folder in [tiny_dir] + ([odd_dir()] if odd_dir() else []):
        got = {(r.item_a, r.item_b): r for r in events.pairwise_pearson(spark, folder).collect()}
        want = duck(folder).execute(events.PAIRWISE_PEARSON_SQL).df()
        assert len(got) == len(want)
        for a, b, n, r in zip(want["item_a"], want["item_b"], want["n"], want["r"]):
            g = got[(a, b)]
            assert g.n == n
            if r != r or r is None:
                assert g.r is None
            else:
                assert g.r == pytest.approx(r, abs=1e-9)
                assert g.p_value == pytest.approx(t_two_sided_p(float(r), int(n)), abs=1e-12)


def test_t_p_values_known():
    # Two-sided p of Student's t: t = 2.0 with 10 degrees of freedom gives 0.07339.
    r = 2.0 / (2.0 ** 2 + 10) ** 0.5
    assert t_two_sided_p(r, 12) == pytest.approx(0.0733880, abs=1e-6)
    assert t_two_sided_p(1.0, 5) == 0.0 and t_two_sided_p(0.5, 2) is None


def test_classifier_beats_bound(spark, tiny_dir):
    result = devices.activity_classifier(spark, tiny_dir).collect()
    assert result
    held = [r for r in result]
    counts = collections.Counter(r.gt for r in held)
    share = max(counts.values()) / len(held)
    accuracy = sum(r.gt == r.prediction for r in held) / len(held)
    assert accuracy >= min(2 * share, 0.9)
