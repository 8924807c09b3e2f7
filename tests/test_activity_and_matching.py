"""Active customers and misspelt leads against brute force; all people are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F
from starloom.plans.activity import active_customers, latest_days
from starloom.plans.matching import leads_with_typing_errors, person_keys

FIRST = dt.date(2025, 1, 1)


def _expected(rows):
    out = {}
    for day in {d for _, _, d in rows}:
        counts = [
            len({c for k, c, d in rows if k == kind and 0 <= (day - d).days < span}) for kind in ("visit", "order") for span in (1, 7, 30)
        ]
        out[day] = tuple(counts)
    return out


def test_active_customers_equal_brute_force_and_go_on_from_the_stored_days(spark):
    rng = random.Random(4)
    rows = sorted({(rng.choice(["visit", "order"]), rng.randrange(25), FIRST + dt.timedelta(rng.choice([rng.randrange(90), 200]))) for _ in range(220)})
    frame = spark.createDataFrame(rows, "kind string, customer_id long, day date")
    expected = _expected(rows)
    assert {r[0]: tuple(r[1:]) for r in active_customers(frame).collect()} == expected
    cut = FIRST + dt.timedelta(40)
    early, late = frame.where(F.col("day") < cut), frame.where(F.col("day") >= cut)
    later = {r[0]: tuple(r[1:]) for r in active_customers(late, latest_days(early)).collect()}
    assert later == {day: counts for day, counts in expected.items() if day >= cut}
    assert active_customers(frame.where("false")).count() == 0


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_leads_equal_brute_force(spark):
    rng = random.Random(5)

    def word(n):
        return "".join(rng.choices("abÑ1", k=rng.randrange(n)))

    def people(n):
        odd = [("Ana ", "d1", FIRST), ("ANA", "D1", FIRST), (None, "d1", FIRST), ("ana", None, FIRST), ("ana", "d1", None)]
        return odd + [(word(5), word(5), FIRST + dt.timedelta(rng.randrange(2))) for _ in range(n)]

    leads, customers = people(120), [(*p, i % 40) for i, p in enumerate(people(120))]
    names = "full_name string, document string, birth_date date"
    found = leads_with_typing_errors(
        person_keys(spark.createDataFrame(leads, names), "lead"),
        person_keys(spark.createDataFrame(customers, f"{names}, customer_id long"), "customer", "customer_id"),
    )

    def key(person):
        return tuple(v.rstrip(" ").lower() if isinstance(v, str) else v for v in person)

    whole = {key(c[:3]) for c in customers if None not in c}
    expected = set()
    for lead in {key(p) for p in leads if None not in p} - whole:
        for c in customers:
            if None not in c and c[2] == lead[2]:
                name, document, _ = key(c[:3])
                a, b = _edits(lead[0], name), _edits(lead[1], document)
                if 1 <= a + b <= 2:
                    expected.add((*lead, c[3], name, document, a, b))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
