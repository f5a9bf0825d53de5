"""Properties of the totals over generated events."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterline import schemas as S
from meterline.operators import events as E
from meterline.operators import metrics as M
from fixtures import archive_df, users_df

# Made-up events: (seconds after T0 within 3 hours, user, antenna, app, bytes or null).
EVENT = st.tuples(
    st.integers(0, 3 * 3600),
    st.sampled_from(["u1", "u2", "u3"]),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["CHAT", "chat", " MAIL", None]),
    st.one_of(st.none(), st.integers(-10, 10**10)),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _per_type_totals(df):
    rows = df.groupBy("timestamp", "type").agg(F.sum("value").alias("v")).collect()
    out = {}
    for r in rows:
        out.setdefault(r.timestamp, {})[r.type] = r.v
    return out


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=40))
def test_families_have_equal_totals_per_hour(spark, events):
    joined = E.enrich_archive(archive_df(spark, events), users_df(spark))
    for per_type in _per_type_totals(M.hourly_totals(joined)).values():
        assert len(set(per_type.values())) == 1


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=40), st.randoms())
def test_input_order_does_not_matter(spark, events, rnd):
    shuffled = list(events)
    rnd.shuffle(shuffled)
    a = M.hourly_totals(E.enrich_archive(archive_df(spark, events), users_df(spark))).collect()
    b = M.hourly_totals(E.enrich_archive(archive_df(spark, shuffled), users_df(spark))).repartition(3).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


@SETTINGS
@given(st.lists(EVENT, min_size=1, max_size=40))
def test_five_minute_totals_roll_up_to_hourly_when_all_users_are_known(spark, events):
    archive = archive_df(spark, events)
    five = M.five_minute_totals(archive, {"antenna_id": S.ANTENNA_TOTAL})
    rolled = (
        five.groupBy(F.window("timestamp", "1 hour").start.alias("timestamp"), "id")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    hourly = M.hourly_totals(E.enrich_archive(archive, users_df(spark)), {"antenna_id": S.ANTENNA_TOTAL}).collect()
    assert {(r.timestamp, r.id, r.value) for r in rolled} == {(r.timestamp, r.id, r.value) for r in hourly}


@SETTINGS
@given(st.sets(st.integers(-(10**12), 10**12), min_size=1, max_size=60), st.integers(1, 10**6))
def test_global_row_number_matches_a_sort(spark, values, width):
    from meterline.operators.ranking import global_row_number

    df = spark.createDataFrame([(v,) for v in values], "k long")
    got = {r.k: r.n for r in global_row_number(df, "k", "n", bucket_width=width).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
