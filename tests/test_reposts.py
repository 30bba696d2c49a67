"""Record linkage of ads on rows made up for the test."""

import random

from urbanlens.plans.listings.reposts import ATTRIBUTES, _patterns, link_reposts


def test_reposts_are_linked_and_bare_ads_are_not(spark):
    rnd = random.Random(1)
    ads = [{c: str(rnd.randint(1, 60)) for c in ATTRIBUTES} | {"price": str(rnd.randint(200, 900)), "url": f"u{i:04}"} for i in range(600)]
    again = [a | {"url": a["url"] + "x", "price": str(round(int(a["price"]) * 0.93)), rnd.choice(ATTRIBUTES): None} for a in ads[::5]]
    bare = [dict.fromkeys(ATTRIBUTES) | {"price": "300", "title": "flat", "url": f"v{i}"} for i in range(40)]
    columns = ["url", "price", *ATTRIBUTES]
    table = spark.createDataFrame([tuple(a[c] for c in columns) for a in ads + again + bare], ", ".join(f"{c} string" for c in columns))
    flats = {r.url: r.flat for r in link_reposts(table).collect()}
    assert flats == {a["url"]: a["url"].removesuffix("x") for a in ads + again + bare}
    assert link_reposts(table.limit(0)).collect() == []


def test_compared_ads_are_never_broadcast(spark):
    ads = spark.range(9).selectExpr("concat('u', id) as id", "array_repeat(id % 3, 9) as values", "300D as price")
    pairs = _patterns(ads)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == 9
