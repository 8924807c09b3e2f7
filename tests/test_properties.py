"""Column functions against brute-force Python versions on generated inputs."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.functions import device_of, parse_day_first


def device_by_hand(ua):
    """The device rule, written out in plain Python."""
    if ua is None:
        return None
    o, c, s = ua.find("(") + 1, ua.find(")") + 1, ua.find(";") + 1
    inner = ua[o:c - 1] if c > o else ""
    e = s if ";" in inner else c
    if c > o and e > o:
        return ua[o:e - 1]
    return None


def day_first_by_hand(text):
    if text is None:
        return None
    cut = text.strip(" ").split(" ")[0]
    if not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", cut):
        return None
    d, m, y = (int(x) for x in cut.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


agents = st.one_of(st.none(), st.text(alphabet="();ab X1", max_size=14))
dates = st.one_of(
    st.none(),
    st.builds(
        lambda d, m, y, tail: f"{d}/{m}/{y}{tail}",
        st.integers(0, 32).map(lambda x: str(x) if x % 3 else f"{x:02d}"),
        st.integers(0, 13).map(lambda x: str(x) if x % 2 else f"{x:02d}"),
        st.sampled_from(["1999", "2016", "2000", "0999", "99", "10000", "2024"]),
        st.sampled_from(["", " 10:00:00", "  ", "x"]),
    ),
    st.text(alphabet="0123456789/ -", max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(agents, min_size=1, max_size=40))
def test_device_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(a,) for a in batch], "ua string")
    got = [r[0] for r in df.select(device_of("ua")).collect()]
    assert got == [device_by_hand(a) for a in batch]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(dates, min_size=1, max_size=40))
def test_day_first_matches_brute_force(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_day_first("t")).collect()]
    assert got == [day_first_by_hand(t) for t in batch]
