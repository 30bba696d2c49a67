"""The document operators against brute force and exact round trips, on made-up rows."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from urbanlens.llm import imatch, leaks, packing, sharding, simhash, suffix_repeats, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts():
    """Odd texts first, then texts that share passages and copies."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(2, 9)))
    passages = [" ".join(word() for _ in range(rnd.randint(10, 60))) for _ in range(8)]
    own = lambda: " ".join(word() for _ in range(rnd.randint(3, 40)))
    texts = [None, "", " \n ", "one", "a" * 700, "ab " * 200, "é" * 150]
    texts += [" ".join(rnd.choice([rnd.choice(passages), own()]) for _ in range(rnd.randint(1, 4))) for _ in range(80)]
    return texts + texts[10:20]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def odd_tables(spark):
    """No rows; null ids, repeated rows and a column that an operator also uses."""
    empty = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "x y z", None, None, 5), (1, "x y z", None, None, 5), (2, "", "en", "s", 0)], SCHEMA)
    return empty, odd.withColumn("fingerprint", F.lit("kept")).withColumn("text_id", F.lit(3))


@pytest.mark.parametrize("length", [60, 200])
def test_repeated_bytes(docs, texts, length):
    counts = collections.Counter()
    data = [(t or "").encode() for t in texts]
    for b in data:
        counts.update(b[i : i + length] for i in range(len(b) - length + 1))
    found = {r.text_id: r for r in suffix_repeats.repeated_spans(docs, length).collect()}
    keys = {r[0]: r[1] for r in docs.select("doc_id", suffix_repeats.text_key()).collect()}
    for i, b in enumerate(data):
        covered = bytearray(len(b))
        for at in range(len(b) - length + 1):
            if counts[b[at : at + length]] > 1:
                covered[at : at + length] = b"\1" * length
        got = found[keys[i]]
        assert bytes(got.kept) == bytes(x for x, c in zip(b, covered) if not c)
        assert sum(e - s for s, e in zip(got.starts, got.ends)) == sum(covered)


def test_simhash_fingerprints_and_components(spark, docs, texts):
    def expected(text):
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << j for j in range(64) if 2 * sum(h >> j & 1 for h in hashes) > len(hashes))

    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [expected(t) for t in texts]
    assert [got[i].fingerprint & (2**64 - 1) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == components(prints)


def components(prints):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(prints))]


def test_crowded_keys_lose_no_link(spark):
    rnd = random.Random(1)
    center = rnd.getrandbits(62)
    prints = sorted({center ^ 1 << rnd.randrange(20) ^ 1 << rnd.randrange(20) ^ 1 << rnd.randrange(20) for _ in range(300)}
                    | {center ^ 1 << a ^ 1 << b for a in range(20, 30) for b in range(30, 60)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    roots = {r.node: r.root for r in simhash.connected_components(simhash.near_links(table)).collect()}
    assert [roots.get(p, p) for p in prints] == [prints[i] for i in components(prints)]


def test_shards_are_even_and_keep_groups(docs, texts):
    rows = sharding.assign_shards(docs, shards=4).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    assert len(rows) == len(texts) and max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    shards = collections.defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id] or ""].add(r.shard)
    assert max(map(len, shards.values())) == 1


def test_a_group_larger_than_a_shard_fills_several(spark):
    rows = spark.createDataFrame([(i, "same" if i < 60 else str(i)) for i in range(100)], "doc_id long, text string")
    got = sharding.assign_shards(rows, shards=4).collect()
    assert sorted(collections.Counter(r.shard for r in got).values()) == [25] * 4


def test_shards_hold_every_row_once_when_copies_dominate(spark):
    # A third of the rows are copies of one text; ids repeat and are missing in places.
    rows = [(None if i % 97 == 0 else i // 2, "copy" if i % 3 == 0 else f"pair {i // 6}" if i % 3 == 1 else str(i)) for i in range(900)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(i for i, _ in rows)
    sizes = collections.Counter(r.shard for r in got)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, at) for s, n in sizes.items() for at in range(n)}


def test_packed_pieces_hold_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, os.path.join(folder, packing.VOCABULARY), size=256).collect()
    own, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        own[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert b"".join(b for _, b in sorted(own[i])) == b"".join(x.to_bytes(4, "little") for x in ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256


def test_related_documents_share_sequences_wherever_they_stand(spark, monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(packing, "SHARD_TOKENS", 3000)
    topics = ["harbour ships sail", "violin concert music", "glacier frozen winter", "kitchen recipe butter", "planet orbit telescope", "football stadium goal"]
    # Every partition holds one document of each topic.
    rows = [(i, topics[i % 6] + " and the other one") for i in range(6 * 40)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 40), "doc_id long, text string")
    found = collections.defaultdict(set)
    for r in packing.pack(docs, os.path.join(folder, packing.VOCABULARY), 64).collect():
        found[r.sequence_id].add(r.doc_id % 6)
    assert sum(len(t) > 1 for t in found.values()) <= 6


def test_a_sequence_of_short_documents_holds_neighbours_to_its_end():
    docs = [np.array([10 + i % 2, 20 + i % 2, 1], np.uint16) for i in range(200)]
    pieces = list(packing.pack_shard(docs, np.ones(1 << 16, np.float32) * (np.arange(1 << 16) > 1), 3.0, 300))
    assert {d % 2 for d, _, _, sequence, _ in pieces if sequence == 0} == {0}


def test_imatch_tells_edits_from_other_texts(docs, texts):
    terms = imatch.lexicon(docs)
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprints(docs, ["doc_id"], terms).collect()}
    assert len(prints) == len(texts) and {len(p) for p in prints.values()} == {imatch.PARTS * imatch.DIGITS}
    assert all(prints[i] == prints[len(texts) - 10 + i - 10] for i in range(10, 20))


def test_benchmark_passages_with_other_numbers_and_names(spark):
    # Made-up questions. In documents 3 and 6 two numbers become equal, or equal ones differ; document 4 only looks alike.
    question = "A farmer called Anna has 12 apples and sells 5 apples to Boris for 3 dollars each day"
    rows = [(1, "Before. " + question + " After."), (2, question.replace("Anna", "Clara").replace("12", "70").replace("5", "9")),
            (3, question.replace("5 apples", "12 apples")), (4, "A farmer has nothing to sell to anyone"), (5, None)]
    equal = "What is 7 times 7 minus 2 in total?"
    rows.append((6, equal.replace("times 7", "times 8")))
    items = [(7, question), (8, None), (9, equal)]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.exact) for r in found.collect()} == {(1, 7, True), (2, 7, False), (3, 7, False), (6, 9, False)}


def test_verbatim_copies_of_short_items_and_items_full_of_slots(spark):
    # Made-up questions, copied word for word, some in another case.
    items = ["Add 5 km 200 m 30 cm and 7 km 450 m 80 cm", "What Is The Longest River Of All In South America", "WHO WROTE THE OLD BOOK OF RED AND GREEN SONGS", "Why is snow white?"]
    texts = [f"Some words before. {t} And some after" for t in (items[0], items[1], items[2].lower(), items[3].upper())] + [items[3], items[1].capitalize(), "Why is snow"]
    found = leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.words, r.exact) for r in found.collect()} == {
        (d, i, len(items[i].split()), True) for d, i in ((0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, 1))}


def test_short_and_dense_items_with_other_numbers(spark):
    # Made-up questions and documents; the last document only has the numbers in common.
    items = ["Add 5 km 200 m 30 cm and 7 km 450 m 80 cm", "What is 12 times 7?", "Sum 4 kg 2 g 3 mg 5 kg 9 g 7 mg 8 kg 1 g and tell what remains of 6 kg after that"]
    texts = ["Try this: add 6 km 300 m 40 cm and 8 km 550 m 90 cm now.", "They ask what is 13 times 8? Then", items[2].replace("4 kg", "44 kg").replace("1 g", "17 g"), "12 apples and 7 km 5 m away"]
    found = leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.exact) for r in found.collect()} == {(0, 0, False), (1, 1, False), (2, 2, False)}


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(2)
    calm, rude = [f"word{i}" for i in range(300)], ["oafish", "lout", "dolt"]  # mild words, made up as insults
    rows, labels = [(10_000, None, None)], []
    for i in range(900):
        toxic = i % 7 == 0
        rows.append((i, " ".join(rnd.sample(calm, 30) + (rnd.sample(rude, 2) if toxic else [])), None))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    model = toxicity.fit_on_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, model).collect()}
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((scores[i] >= 0.5) == (i % 7 == 0) for i in held) and scores[10_000] < 0.5


def test_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(None, None)], "item_id long, text string")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    for table in odd_tables(spark):
        n = table.count()
        assert simhash.near_duplicates(table).count() == n
        assert sharding.assign_shards(table).count() == n
        assert packing.packed_pieces(table, folder).count() == n
        for kept, rows in ((toxicity.drop_toxic(table, labels), n), (simhash.keep_one_of_each(table), n and 3),
                           (suffix_repeats.remove_repeats(table), n), (leaks.drop_leaking(table, items), n)):
            assert kept.columns == table.columns and kept.count() == rows
