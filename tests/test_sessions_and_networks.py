"""Web sessions and network countries on small made-up hits."""

import datetime as dt
from starloom.plans.networks import network_countries
from starloom.plans.sessions import web_sessions

UTC = dt.timezone.utc


def hit(user, host, agent, hour, minute, second=0, status=200, day=1):
    return (user, host, agent, dt.datetime(2025, 11, day, hour, minute, second, tzinfo=UTC), status)


def sessions(spark, hits):
    schema = "remote_user string, host string, user_agent string, received_at timestamp, status int"
    rows = web_sessions(spark.createDataFrame(hits, schema)).collect()
    return sorted((r.visitor, r.remote_host, (r.ended_at - r.started_at).seconds, r.hits, r.hosts, r.failed_hits) for r in rows)


def test_a_pause_of_exactly_thirty_minutes_continues_a_session(spark):
    hits = [hit("Ana", "h1", "a", 9, 0), hit("ana", "h2", "b", 9, 30), hit("ana", "h1", "a", 10, 0, 1, 404)]
    assert sessions(spark, hits) == [("ana", None, 0, 1, 1, 1), ("ana", None, 1800, 2, 2, 0)]


def test_sessions_run_over_hours_and_midnight(spark):
    times = [(22, 50, 1), (23, 10, 1), (23, 35, 1), (0, 4, 2), (0, 30, 2), (1, 0, 2), (3, 0, 2), (3, 0, 2)]
    hits = [hit("ana", "h", "a", h, m, day=d) for h, m, d in times]
    assert sessions(spark, hits) == [("ana", None, 0, 2, 1, 0), ("ana", None, 7800, 6, 1, 0)]


def test_hits_without_a_user_belong_to_their_host_and_agent(spark):
    hits = [hit("-", "h1", "a", 9, 0), hit("-", "h1", "b", 9, 1), hit("-", "h2", "a", 9, 2), hit("-", "h1", "a", 9, 3)]
    assert sessions(spark, hits) == [("-", "h1", 0, 1, 1, 0), ("-", "h1", 180, 2, 1, 0), ("-", "h2", 0, 1, 1, 0)]
    assert sessions(spark, []) == []


def test_the_most_specific_valid_network_places_a_host(spark):
    day = dt.date(2025, 1, 1)
    networks = [
        ("10.0.0.0/8", "Chile", day, None),
        ("10.1.0.0/16", "Peru", day, dt.date(2025, 6, 30)),
        ("10.1.0.0/16", "PERU ", day, dt.date(2025, 6, 30)),
        ("10.1.0.0/16", "Spain", dt.date(2025, 7, 1), None),
        ("10.1.0.0/16", "Italy", dt.date(2025, 7, 1), None),
        ("2001:DB8::/32", "France", day, None),
        ("2001:db8:0:1::/64", None, day, None),
        ("10.1.2.3", "Nowhere", day, None),
        ("10.1.2.0/99", "Nowhere", day, None),
        ("not a network", "Nowhere", day, None),
    ]
    hosts = [
        ("10.9.9.9", 20250301), ("10.1.2.3", 20250630), ("10.1.2.3", 20250701), ("11.0.0.1", 20250301),
        ("2001:0db8:0:1:0:0:0:7", 20250301), ("2001:DB8:0:1::7", 20250301), ("10.9.9.9", 20241231), ("some-host", 20250301),
    ]
    placed = network_countries(
        spark.createDataFrame(hosts * 2, "remote_host string, visit_date int"),
        spark.createDataFrame(networks, "network string, country string, first_day date, last_day date"),
    )
    assert sorted(tuple(r) for r in placed.collect()) == [
        ("10.1.2.3", 20250630, "peru"), ("10.1.2.3", 20250701, "italy"), ("10.9.9.9", 20250301, "chile"),
        ("2001:0db8:0:1:0:0:0:7", 20250301, "france"), ("2001:DB8:0:1::7", 20250301, "france"),
    ]
