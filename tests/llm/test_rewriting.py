"""Infilling, alignment of two tokenizers and exact copies, against plain versions.

All texts are made up here; they include nulls, odd white space, markers and repeats.
"""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import alignment, infilling, repeats
from tessera.llm.common import with_groups
from tessera.llm.perfect_hash import PerfectHash
from tessera.llm.vocabularies import BYTE_FILE, aligner
from tests.llm import plain
from tests.llm.test_operators import rows, table

ODD = [None, "", " ", "\n", "\n\n\n", "one line", "ends\n", "a\r\nb\rc", "é\nß\n日本\n𝄞", "has <P> in it\nb", "<", "a<\n>b\nM>", "x\n" * 700]
SPACED = ["a  b", "a\xa0 b", "a\xa0  b", " \n\n x\n y", "x;\r\ny", "\x1c a \x85 b", "<|endoftext|> <s>x", "▁a b", "it's 'S a\x00 d", "é́ ½ ﬁ　x  y"]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    mixed = ["".join(r.choice("ab é\n<>PSM. 日") for _ in range(r.randint(1, 120))) for _ in range(80)]
    spaced = ["".join(r.choice("  \n\ra'stllB1.;{}()é日\xa0 ") for _ in range(40)) for _ in range(80)]
    return ODD + SPACED + mixed + spaced + ["the same  words", "the same words", "the\tsame words", "the same words "]


def test_examples_are_cut_between_lines_and_restored(spark, texts):
    ids = [None, *range(1, len(texts))]
    out = infilling.infill_documents(table(spark, texts, ids))
    expected = [(d, *plain.infilled(d, t)) for d, t in zip(ids, texts)]
    assert rows(out, "id", "text", "form", "n_lines", "prefix_chars", "middle_chars") == sorted(expected, key=repr)
    back = out.select("id", infilling.original_text(F.col("text"), F.col("form")).alias("was"))
    assert rows(back, "id", "was") == sorted(((d, t or "") for d, t in zip(ids, texts)), key=repr)
    assert out.where("form = 'plain'").count() < len(texts) / 2 and out.select("rest.score", "rest.row").count() == len(texts)
    assert infilling.infill_documents(table(spark, [])).count() == 0


def test_share_of_documents_to_turn(spark):
    df = table(spark, ["a\nb\nc"] * 400)
    assert infilling.infill_documents(df, rate=0).where("form != 'plain'").count() == 0
    some = infilling.infill_documents(df, rate=30, suffix_first=0)
    assert 80 < some.where("form = 'psm'").count() < 160 and some.where("form = 'spm'").count() == 0


@pytest.mark.parametrize("common", [1_000_000, 20, 0])
def test_alignment_equals_a_plain_version(spark, texts, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    folder = os.environ["TOKENIZER_DIR"]
    code = aligner(folder)
    byte_level = Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
    byte_level.encode_special_tokens = True
    own = lambda text: byte_level.encode(text, add_special_tokens=False).ids
    expected = plain.alignments(texts, own, code._b.encode, code.a_bytes, code.b_bytes)
    got = alignment.align_documents(table(spark, texts), with_groups=True)
    columns = ["id", "n_a", "n_b", "n_groups", "n_best", "count_sum", "groups"]
    assert rows(got, *columns) == sorted(((i, *e) for i, e in enumerate(expected)), key=repr)
    assert got.where("(groups = '') != (groups_sha256 = '') or groups != '' and groups_sha256 != sha2(groups, 256)").count() == 0
    assert sum(not e[0] for e in expected) < 10


def test_alignment_of_nothing(spark):
    assert alignment.align_documents(table(spark, [])).count() == 0
    assert rows(alignment.align_documents(table(spark, [None, ""])), "n_a", "n_groups", "groups_sha256") == [(0, 0, "")] * 2


@pytest.mark.parametrize("known", ["doc_id < 60", "doc_id % 2 = 0", "true", "false", "null"])
def test_exact_copies(spark, texts, monkeypatch, known):
    monkeypatch.setattr(repeats, "BUCKET_DIGESTS", 40)
    texts = texts + texts[5:30] + ["often"] * 50
    ids = [None, *range(1, len(texts) - 1), 7]  # one id twice, one missing
    out = repeats.mark_repeats(table(spark, texts, ids), F.expr(known))
    got = rows(out, "id", "keep_id", "group_size", "digest")
    assert got == sorted(plain.repeats(list(zip(ids, texts))), key=repr)
    assert out.where("kept").count() == out.select("digest").distinct().count()
    assert out.where("kept and not id <=> keep_id").count() == 0


def test_copies_without_names_and_rows(spark):
    nameless = repeats.mark_repeats(table(spark, ["a", "a", None], [None, None, None]), F.lit(False))
    assert rows(nameless, "id", "keep_id", "group_size", "kept") == [(None, None, 1, True), (None, None, 2, False), (None, None, 2, True)]
    assert repeats.mark_repeats(table(spark, []), F.lit(True)).count() == 0


def test_perfect_hash_fills_its_slots():
    r = np.random.default_rng(3)
    for n in (0, 1, 2, 5000):
        digests = r.integers(0, 1 << 63, (n, 4), np.uint64)
        made = PerfectHash.of(digests)
        again = PerfectHash.unpacked(made.sizes, made.packed())
        assert sorted(again.slots(digests)) == list(range(n))
        others = again.slots(r.integers(0, 1 << 63, (100, 4), np.uint64))
        assert ((others >= -1) & (others < max(n, 1))).all()


def test_large_groups_keep_to_their_rows(spark, tmp_path):
    df = spark.range(1000).select("id", F.when(F.col("id") < 600, 0).otherwise(F.col("id") % 300).alias("k"))
    df.write.parquet(str(tmp_path / "rows"))
    df.where("k < 200").groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("first")).write.parquet(str(tmp_path / "groups"))
    left, right = (spark.read.parquet(str(tmp_path / t)) for t in ("rows", "groups"))
    assert rows(with_groups(left, right, "k", "n"), "id", "k", "first") == rows(left.join(right, "k", "left"), "id", "k", "first")
