"""Operators on whole corpora: similarity, leaks, shards and mixes, against brute force."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import decontamination, groups, mixing, sharding, similarity_join

DOCS = "doc_id long, text string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def test_links_match_brute_force(spark):
    draw = random.Random(2)
    texts = [None, "", "short one", "Short  ONE", "x"]
    for _ in range(12):
        base = [f"w{draw.randrange(2000)}" for _ in range(100)]
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(100)] = "new"
            texts.append(" ".join(copy))
    how = similarity_join.Similarity(bucket_rows=4, family_rows=3)
    got = {r.doc_id: r for r in similarity_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), DOCS), how=how).collect()}
    distinct = {" ".join((t or "").lower().split()): i for i, t in enumerate(texts)}
    for text, i in distinct.items():
        near = [
            j for other, j in distinct.items()
            if j != i and len(shingles(text) & shingles(other)) >= 0.8 * len(shingles(text) | shingles(other))
        ]
        assert got[i].n_links == len(near)
        assert {got[j].class_id for j in near} <= {got[i].class_id}
    assert got[0].class_id == got[1].class_id != got[2].class_id == got[3].class_id
    kept = similarity_join.one_per_class(spark.createDataFrame(list(enumerate(texts)), DOCS), how=how)
    assert kept.count() == len({r.class_id for r in got.values()})


def test_rows_without_a_key_of_their_own_are_kept_once(spark):
    texts = [f"text {i} has words of its own: " + " ".join(f"w{i}x{k}" for k in range(20)) for i in range(4)]
    docs = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (None, texts[2]), (8, texts[3])], DOCS)
    kept = similarity_join.one_per_class(docs)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, texts[0]), (0, texts[1]), (7, texts[2]), (8, texts[3])]
    items = spark.createDataFrame([(1, texts[1])], "item_id long, text string")
    assert sorted(r.text for r in decontamination.without_leaks(kept, items).collect()) == [texts[0], texts[2], texts[3]]


def test_connected_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.id: r.group for r in groups.connected_groups(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_changed_questions_are_leaks_only_if_values_agree(spark):
    items = spark.createDataFrame(
        [(1, "Tom has 5 apples and gives 5 apples to Anna before lunch on Monday"), (2, None), (3, ""), (4, "tiny item here"), (4, "tiny item here")],
        "item_id long, text string",
    )
    docs = [
        (1, "so Tom has 9 apples and gives 9 apples to Berta before lunch on Friday ok"),
        (2, "so Tom has 9 apples and gives 8 apples to Berta before lunch on Friday ok"),
        (3, "nothing alike in here at all, really nothing"), (4, None), (5, ""), (6, "a tiny item here too"),
    ]
    got = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), items)
    found = {(r.doc_id, r.item_id): r.changed for r in got.collect()}
    assert found[1, 1] is True and found[6, 4] is False
    assert {d for d, _ in found} <= {1, 2, 6}
    left = decontamination.without_leaks(spark.createDataFrame(docs, DOCS), items)
    assert {3, 4, 5} <= {r.doc_id for r in left.collect()}


def test_a_value_that_disagrees_removes_only_its_own_windows(spark):
    items = spark.createDataFrame([
        (1, "Tom Smith has a small shop by the old harbour and every morning Smith gives bread to the poor"),
        (2, "A box holds 5 red balls and another box on the upper shelf of the same room holds 5 blue balls"),
        (3, "A farmer owns 5 brown cows and also keeps 3 white goats behind the barn"),
    ], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "we read that Tom Smith has a small shop by the old harbour and every morning Smith gives bread to the poor"),
        (2, "A box holds 5 red balls and another box on the upper shelf of the same room holds 4 blue balls"),
        (3, "A farmer owns 4 brown cows and also keeps 4 white goats behind the barn"),
    ], DOCS)
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(1, 1): False, (2, 2): True, (3, 3): True}


def test_short_items_are_found_only_as_a_whole(spark):
    items = spark.createDataFrame([(1, ""), (2, "What is rust"), (3, "What is iron ore"), (4, " ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "What a day"), (2, "What is rust, they asked"), (3, "What is iron")], DOCS)
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()] == [(2, 2)]


def test_items_of_names_and_numbers_are_found(spark):
    texts = ["Who was Martin Luther King Junior?", "1 4 9 16 25 36 49 64 81 100", "Tom Hill has 5 old maps", "Who was Anna Maria Luise Berta Clara Dora?"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(i, f"they asked then {t} and went on") for i, t in enumerate(texts)] + [(9, "1 4 9 17 25 36 50 64 81 101"), (10, "we met Anna Maria Luise Berta Clara Dora")], DOCS)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_weights_move_rows_only_within_their_subtree(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("old").alias("rack"))
    tree = sharding.even_tree(24)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else s.weight) for s in tree]
    placed = sharding.shard_rows(docs, "doc_id", tree)
    both = placed.join(sharding.place_rows(docs, "doc_id", heavier).select("doc_id", F.col("region").alias("r"), F.col("rack").alias("k"), F.col("shard").alias("s")), "doc_id").collect()
    for row in both:
        if row.region != row.r:
            assert row.r == "region0"
        elif row.rack != row.k:
            assert row.r == "region0" and row.k == "rack1"
        elif row.shard != row.s:
            assert row.s == 5
    grown = sharding.place_rows(docs, "doc_id", sharding.even_tree(25), "grown")
    assert {r.grown for r in placed.join(grown.select("doc_id", "grown"), "doc_id").where("shard <> grown").collect()} == {24}
    slots = defaultdict(list)
    for row in both:
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = spark.createDataFrame([(None,), (None,), (1,)], "doc_id long")
    assert sharding.shard_rows(odd, "doc_id", tree).count() == 3
    assert sharding.shard_rows(odd.limit(0), "doc_id", tree).count() == 0


def test_every_source_stays_within_a_block_of_its_share(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}
    order = mixing.fair_cycle(mixing.apportion(weights, 100))
    seen = Counter()
    for now, source in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[s] - w * now) < 1 for s, w in weights.items())
    docs = spark.createDataFrame([(i, "a" if i % 3 else "b") for i in range(300)] + [(900, None), (901, "other")], "doc_id long, source string")
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}, block_rows=5, cycle=10)
    rows = mixed.orderBy("mix_block", "mix_row").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    assert {r.doc_id for r in rows[-2:]} == {900, 901}
    on_target = Counter(r.source for r in rows if r.on_target)
    assert abs(on_target["a"] - on_target["b"]) <= 5 and on_target["b"] == 100
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0


def test_any_number_of_sources_and_any_weight_stay_within_a_block(spark):
    thirds = {s: 1.0 for s in "abc"}
    many = {"rare": 0.0005} | {f"s{i}": 1.0 / (i + 3) for i in range(250)}
    for weights, total in ((thirds, 60000), (many, 40000)):
        whole = sum(weights.values())
        sizes = [(s, int(total * w / whole) + 40) for s, w in weights.items()]
        docs = spark.createDataFrame(sizes, "source string, n int").select(
            "source", F.explode(F.sequence(F.lit(1), "n")).alias("k")
        ).withColumn("doc_id", F.concat_ws("-", "source", "k"))
        rows = mixing.mix_sources(docs, weights).select("source", "on_target", "mix_block", "mix_row").toPandas()
        assert len(rows) == sum(n for _, n in sizes) and not rows.duplicated(["mix_block", "mix_row"]).any()
        rows = rows[rows.on_target].sort_values(["mix_block", "mix_row"]).reset_index()
        assert len(rows) > 0.9 * total
        for source, places in rows.groupby("source").groups.items():
            share = weights[source] / whole
            # Just after each row of the source, and just before it.
            assert all(-16 < k + 1 - share * (at + 1) < 16 and -16 < k - share * at < 16 for k, at in enumerate(places))


def test_shards_read_by_slot_follow_the_mix(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 600, "small").otherwise("large").alias("source"))
    mixed = corpus_pipeline.mix_by_weight(spark, docs, "")
    sharded = corpus_pipeline.assign_shards(spark, mixed, "")
    assert {"doc_id", "source", "shard", "slot"} <= set(sharded.columns) and "mix_block" not in sharded.columns
    place = {r.doc_id: i for i, r in enumerate(mixed.orderBy("mix_block", "mix_row").collect())}
    shards = defaultdict(list)
    for row in sharded.orderBy("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all([place[r.doc_id] for r in rows] == sorted(place[r.doc_id] for r in rows) for rows in shards.values())
    # A tenth of the documents has a quarter of the weight while it lasts.
    early = Counter(r.source for rows in shards.values() for r in rows[:60])
    assert 0.2 < early["small"] / early.total() < 0.3
