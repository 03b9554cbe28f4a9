"""Laws of the report, checked on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from consent_analytics.model import REPORT_COLUMNS
from consent_analytics.operators import cleaning, metrics
from tests.helpers import NO, YES, raw_frame, spark_rows

# Small made-up vocabularies so that copies, conflicts and shared keys are frequent.
maybe = lambda values: st.one_of(st.none(), st.sampled_from(values))
users = st.one_of(st.none(), st.tuples(maybe(["u1", "u2"]), maybe(["FR", "fr", "DE"]), maybe([YES, NO, "{'purposes':{'enabled':['a']}}", "x"])))
rows = st.tuples(
    maybe(["a", "b", "c"]),
    maybe(["2021-01-23 10:00:00", "2021-01-23 09:59:59"]),
    maybe(["pageview", "consent.asked", "consent.given", "Pageview", "ui.click"]),
    maybe(["s.example", "t.example", "S.example"]),
    users,
    st.sampled_from(["2021-01-23-10", "2021-01-23-11"]),
)
cases = st.lists(rows, min_size=1, max_size=25)
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(cases, st.randoms())
def test_order_partitioning_and_copies_do_not_matter(spark, data, rnd):
    shuffled = list(data)
    rnd.shuffle(shuffled)
    copies = shuffled + shuffled[: len(shuffled) // 2]
    a = metrics.hourly_report(cleaning.clean_events(raw_frame(spark, data)))
    b = metrics.hourly_report(cleaning.clean_events(raw_frame(spark, copies).repartition(3)))
    assert spark_rows(a) == spark_rows(b)


@SETTINGS
@given(cases)
def test_deduplicate_is_idempotent(spark, data):
    once = cleaning.deduplicate(raw_frame(spark, data))
    assert spark_rows(cleaning.deduplicate(once)) == spark_rows(once)


@SETTINGS
@given(cases)
def test_consented_never_exceed_totals_and_modes_agree(spark, data):
    clean = cleaning.clean_events(raw_frame(spark, data))
    report = metrics.hourly_report(clean).collect()
    for r in report:
        assert r["pageviews_with_consent"] <= r["pageviews"]
        assert r["consents_asked_with_consent"] <= r["consents_asked"]
        assert r["consents_given_with_consent"] <= r["consents_given"]
    split = metrics.hourly_report_by_join(clean, null_keys="split").collect()
    keep = lambda rs: sorted(tuple(x[c] for c in REPORT_COLUMNS) for x in rs if x["country"] is not None)
    assert keep(report) == keep(split)
