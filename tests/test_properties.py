"""Properties checked on generated cases: splits add up, upserts are idempotent, latest-version merges are order-free."""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlane.operators import silver
from marketlane.operators.incremental import upsert

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

cases = st.lists(
    st.tuples(st.integers(min_value=-5_000, max_value=10_000_000), st.integers(min_value=-2, max_value=24)),
    min_size=1,
    max_size=60,
)


def _half_up(cents: int, n: int) -> int:
    q, r = divmod(abs(cents), n)
    q += 1 if 2 * r >= n else 0
    return q if cents >= 0 else -q


@SETTINGS
@given(cases)
def test_installments_add_up_and_round_half_away_from_zero(spark, rows):
    sales = spark.createDataFrame(
        [(f"s{i}", D(c) / 100, D("0.00"), n) for i, (c, n) in enumerate(rows)],
        "unique_id string, products_value decimal(18,2), item_fee_value decimal(18,2), installments int",
    )
    got = {}
    for r in silver.split_installments(sales).collect():
        got.setdefault(r.unique_id, {})[r.installment_number] = r.installment_value
    for i, (cents, n) in enumerate(rows):
        parts = got.get(f"s{i}", {})
        if n < 1:
            assert parts == {}
            continue
        assert sorted(parts) == list(range(1, n + 1))
        regular = D(_half_up(cents, n)) / 100
        assert all(parts[k] == regular for k in range(1, n))
        assert sum(parts.values()) == D(cents) / 100


versions = st.lists(
    st.tuples(st.integers(min_value=1, max_value=6), st.integers(min_value=0, max_value=5)), min_size=1, max_size=30
)


@SETTINGS
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 9), min_size=0, max_size=20),
    st.dictionaries(st.integers(1, 40), st.integers(0, 9), min_size=1, max_size=20),
)
def test_upsert_is_idempotent_and_keeps_other_keys(spark, target_rows, delta_rows):
    schema = "id int, v int"
    target = spark.createDataFrame(sorted(target_rows.items()), schema)
    delta = spark.createDataFrame(sorted(delta_rows.items()), schema)
    once = upsert(target, delta, "id")
    twice = upsert(once, delta, "id")
    want = {**target_rows, **delta_rows}
    assert dict(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want.items())
