"""Analysis queries agree with their reference SQL on the table with nulls,
repeated rows and repeated keys, and on the smallest scale."""

from __future__ import annotations

import pytest

from clickstar import jobs
from clickstar.operators import analysis_sql as A
from tests.conftest import assert_same_rows, duck_over

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(A)
    if n.endswith("_SQL") and n != "KEYED_SQL"
)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, f"run_{name}")(spark, odd), duck_over(odd, spark), getattr(A, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", ["star_rollup", "conversion_rate", "duration_by_traffic", "sessionize_by_inactivity"])
def test_matches_reference_at_small_scale(spark, sf0001, name):
    assert_same_rows(
        getattr(jobs, f"run_{name}")(spark, sf0001), duck_over(sf0001, spark), getattr(A, f"{name.upper()}_SQL")
    )
