"""The operators against plain versions, on small tables made up here.

The rows include nulls, empty texts, repeats, ties, one long text and columns
whose names the operators use themselves.
"""

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import cotraining, decontamination, kdtree, lines, packing, quality_rules, simhash, toxicity, warc
from tessera.llm.bin_completion import lower_bound, pack
from tessera.llm.subwords import encoder, tokenizer_path
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id int, row string, score string"
PASSAGE = "the quick Brown fox jumps over one lazy dog, and then it sleeps until noon"


def table(spark, texts, ids=None):
    ids = ids or list(range(len(texts)))
    rows = [(i, t, "en" if n % 3 else None, f"s{n % 4}", None if t is None else len(t), n, "x", None) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    words = ["alpha", "Beta", "gamma.", "délta", "of", "the", "x1", "##", "Ωmega", "it's"]
    make = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = "This very line stands in many documents"
    out = [make(r.randint(1, 90)) for _ in range(40)]
    out += [f"{make(9)}\n  {shared.upper()} \n{make(4)}" for _ in range(4)] + [f"{shared}\n{shared}"]
    out += [f"{make(12)} {PASSAGE.upper()} {make(7)}", PASSAGE, "quick brown", "short one", " ".join(["same"] * 60)]
    out += [out[3], out[3], out[3] + " end", None, "", "", " \n\t ", "\n\n", make(9000), "a\x1cb\x85c\xa0d"]
    return out


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_decontamination_finds_every_shared_passage(spark, texts):
    items = [(1, PASSAGE), (2, "quick brown"), (3, None), (10, PASSAGE), (4, "--"), (None, "short one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.mark_contaminated(table(spark, texts), bench)
    assert rows(got, "id", "n_words", "n_hit", "items") == sorted(plain.contaminated(list(enumerate(texts)), items), key=repr)
    none = decontamination.mark_contaminated(table(spark, texts), bench.limit(0))
    assert none.where("n_hit > 0").count() == 0 and none.count() == len(texts)


def test_repeated_lines_stay_in_the_last_document_only(spark, texts):
    ids = [None, *range(1, len(texts))]
    got = lines.drop_repeated_lines(table(spark, texts, ids))
    assert rows(got, "id", "text") == sorted(plain.kept_lines(list(zip(ids, texts))), key=repr)
    assert got.where("n_dropped > 0").count() > 3
    assert "rest" in got.columns and got.select("rest.score", "rest.id").count() == len(texts)


@pytest.mark.parametrize("shared_id", [1, None])
def test_repeated_lines_of_rows_that_share_an_id(spark, shared_id):
    line = "This very line stands in many documents"
    df = table(spark, [f"{line}\nonly here", f"only there\n{line}", line, line], [shared_id, shared_id, 2, 3])
    assert rows(lines.drop_repeated_lines(df).where("n_lines = 2"), "text", "n_dropped") == [("only here", 1), ("only there", 1)]


def test_near_duplicates_follow_links(spark, texts):
    docs = list(enumerate(texts))
    assert rows(simhash.near_duplicates(table(spark, texts)), "id", "group") == sorted(plain.groups(docs), key=repr)
    kept = rows(simhash.distinct_documents(table(spark, texts)), "id")
    assert kept == sorted({(g,) for _, g in plain.groups(docs)}, key=repr)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    r = random.Random(1)
    prints = list({r.getrandbits(48) ^ (1 << r.randrange(48)) for _ in range(30)})
    prints += [p ^ 1 << r.randrange(64) for p in prints[:20]]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash._links(spark.createDataFrame(signed, "fingerprint long").distinct(), 3)
    found = simhash.components(links)
    expected = {min(a, b) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 3}
    assert found.count() >= len(expected) > 0


def test_packing_holds_every_id_once(spark, texts):
    out = packing.pack_documents(table(spark, texts), capacity=64, with_ids=True).collect()
    ids, stops = encoder(tokenizer_path()).encode(pa.array(texts))
    sizes = [b - a + 1 for a, b in zip([0, *stops[:-1]], stops)]
    by_doc = collections.defaultdict(int)
    places = collections.defaultdict(list)
    for p in out:
        by_doc[p.doc_id] += p.length
        assert len(p.ids) == 4 * p.length <= 256
        places[p.sequence_id].append((p.offset, p.length))
    assert by_doc == dict(enumerate(sizes))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:i]) for i in range(len(own))]
    assert len(places) == lower_bound(collections.Counter(p.length for p in out), 64)
    assert packing.pack_documents(table(spark, texts).limit(0)).count() == 0


def test_bin_completion_is_optimal_on_small_cases():
    r = random.Random(1)

    def fewest(items, bins, best):
        if len(bins) >= best or not items:
            return min(best, len(bins))
        for i in range(len(bins)):
            if bins[i] + items[0] <= 20:
                best = fewest(items[1:], [*bins[:i], bins[i] + items[0], *bins[i + 1 :]], best)
        return fewest(items[1:], [*bins, items[0]], best)

    for _ in range(60):
        items = sorted((r.randint(1, 20) for _ in range(r.randint(0, 8))), reverse=True)
        packed = pack(collections.Counter(items), 20)
        assert sum(n for _, n in packed) == fewest(items, [], len(items))
        assert sorted((k for f, n in packed for k, c in f for _ in range(c * n)), reverse=True) == items


def test_encoder_equals_the_tokenizer(texts):
    code = encoder(tokenizer_path())
    odd = ["'s it's 'S", "<|endoftext|>a <|ENDOFTEXT|>", "İstanbul, ½. ÿ. É| ÷x", "  lead trail  ", "ΑΣ ́ x ﬁ"]
    both = [t for t in texts if t] + odd
    ids, stops = code.encode(pa.array(both))
    expected = code._tokenizer.encode_batch(both, add_special_tokens=False)
    assert ids.tolist() == [i for e in expected for i in e.ids]
    assert stops[-1] == len(ids)


def test_statistics_and_verdict(spark, texts):
    got = quality_rules.judge_documents(table(spark, texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows(got, "id", *names) == sorted(((i, *plain.statistics(t)) for i, t in enumerate(texts)), key=repr)
    assert got.where("base_failed and kept").count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    r = random.Random(2)
    texts = ["copy " * 30] * 200 + ["w" * r.randint(0, 400) + str(i) for i in range(600)] + [None, ""]
    out = kdtree.shard_documents(table(spark, texts), shards=8).collect()
    size, slots = collections.Counter(), collections.defaultdict(list)
    for x in out:
        size[x.shard] += x.size
        slots[x.shard].append(x.slot)
    assert len(out) == len(texts) and sorted(size) == list(range(8))
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert kdtree.shard_documents(table(spark, []), shards=8).count() == 0


def plain_shards(rows, shards):
    """A k-d tree over (size, coordinates, text, id) in lists, cut at the row nearest to the median."""
    low = {}
    for _, x, text, _ in rows:
        low[text] = tuple(map(min, low.get(text, x), x))
    rows = [(size, low[text], text, i) for size, x, text, i in rows]
    width = lambda held: [max(v) - min(v) for v in zip(*(x for _, x, _, _ in held), strict=True)]
    span, out = width(rows), {}

    def split(held, first, n):
        if n == 1 or not held:
            out.update({i: first for *_, i in held})
            return
        shares = [w / max(1, s) for w, s in zip(width(held), span, strict=True)]
        dim = shares.index(max(shares))
        held = sorted(held, key=lambda r: (r[1][dim], r[2], r[3]))
        target, before, at = sum(r[0] for r in held) * (n // 2) / n, 0, 0
        while before + held[at][0] < target:
            before, at = before + held[at][0], at + 1
        at += before + held[at][0] - target <= target - before
        split(held[:at], first, n // 2)
        split(held[at:], first + n // 2, n - n // 2)

    split(rows, 0, shards)
    return out


@pytest.mark.parametrize("shards", [7, 1000])
def test_shards_follow_a_plain_tree(spark, monkeypatch, shards):
    monkeypatch.setattr(kdtree, "TOLERANCE", 0)
    r = random.Random(5)
    texts = ["w" * r.randint(0, 90) + str(i % 700) for i in range(1500)] + [None, "", "same", "same"]
    df = table(spark, texts).withColumn("n_chars", F.col("n_chars") % 50)
    head = lambda s: int.from_bytes(s.encode()[:7].ljust(7, b"\0"), "big")
    rows = []
    for x in df.collect():
        text = (x.text or "").encode()
        n = -(2**53) if x.n_chars is None else x.n_chars
        rows.append((len(text) + 1, (n, head(x.source)), xxhash.xxh64_intdigest(text, 42) >> 1, x.doc_id))
    got = kdtree.shard_documents(df, dimensions=("n_chars", "source"), shards=shards).collect()
    assert {x.id: x.shard for x in got} == plain_shards(rows, shards)


def test_shards_take_text_ids(spark):
    df = table(spark, [f"text {i}" for i in range(60)] + ["same"] * 40).withColumn("doc_id", F.concat(F.lit("d-"), "doc_id"))
    df = df.withColumn("doc_id", F.when(F.col("id") != 3, F.col("doc_id")))
    got = kdtree.shard_documents(df, shards=4).collect()
    assert collections.Counter(x.id for x in got) == collections.Counter(x.doc_id for x in df.collect())
    assert {x.shard for x in got} == set(range(4))


def test_archives_read_back(spark, tmp_path):
    long = "é<p>" * 400
    pages = [(1, "http://a/1", long), (5, None, long), (3, "http://b/\n3", long), (2, "http://b/2", None), (4, "http://b/4", ""), (6, "u", "WARC/1.1\r\n\r\n")]
    path = str(tmp_path / "archives")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    for page, size, digest, kind, refers in plain.archived([(p, h) for p, _, h in pages]):
        r = got[f"<urn:page:{page}>"]
        assert (r.record_type, r.payload_bytes, r.payload_digest) == (kind, size, f"sha1:{digest}")
        assert r.refers_to == (f"<urn:page:{refers}>" if refers else None)
    assert bytes(got["<urn:page:5>"].payload).decode() == long
    few = warc.read_warc(spark, path, payload=False).where("record_type = 'revisit' and target_uri like 'http://a%'")
    assert [(r.record_id, r.payload) for r in few.collect()] == [("<urn:page:1>", None)]


@pytest.mark.parametrize("label, run", [("toxic", toxicity.scored_toxicity), ("quality", cotraining.classified_quality)])
def test_classifiers_on_held_out_labels(spark, label, run):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = run(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    answer = "predicted = 1" if label == "toxic" else "kept"
    right = found.where(f"({answer}) = ({label} = 1)").count() / found.count()
    assert right > 0.95


def test_few_labels_tell_nothing(spark, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    for df in (table(spark, texts), table(spark, [])):
        got = cotraining.classify_quality(df, labels)
        assert got.count() == df.count() == got.where("score = 0.5 and metadata_score = 0.5").count()


def test_the_surest_of_all_documents_are_exchanged(spark):
    """Made-up features: the first one decides, and many documents tie."""
    r = np.random.default_rng(5)
    x = np.zeros((900, cotraining.TEXT_FEATURES), np.float16)
    x[:, 0] = np.concatenate([r.permutation(np.arange(-300, 300)) / 64, np.full(300, 5.0)])
    rows = [(i, v.tobytes(), "a" if i % 2 else "b") for i, v in enumerate(x)]
    seen = spark.createDataFrame(rows, "id int, seen binary, m0 string").repartition(5)
    by_text = cotraining.View(np.eye(1, cotraining.TEXT_FEATURES)[0], 0.0)
    unsure = cotraining.View(np.zeros(256), 0.1)
    for_text, for_metadata = cotraining._search(seen, ["m0"])([by_text, unsure], 200, 0.5)
    assert len(for_text[0]) == 0  # the metadata is sure of nothing
    assert (for_metadata[1] == 0).sum() == 100  # no ties among the bad
    assert 60 < (for_metadata[1] == 1).sum() < 140  # drawn from the 300 that tie
    few, _ = cotraining._lowest({5: 2, 3: 4}, 100)
    assert few == 3
