"""Text operators against brute force and the tokenizer libraries, on small made-up texts."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from retainlift.llm import bpe_codec, minhash_dedup, source_mix, token_counts, token_records, toxicity
from retainlift.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, set_id string, n long"
ODD = ["", None, " ", "\n\n", "one", "a b", "  two  spaces ", "x\x00y \x1cz", "Ünï ́ code 漢字😀", "a\xa0b\x85c",
       "<|endoftext|> said <|endoftext|>x", "▁ ▁▁ b", "don't  they'll\t1234", "long" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: odd ones, near copies, repeated rows and ids, and null values."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = list(ODD)
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        for _ in range(rng.randint(1, 5)):
            near = list(base)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
    rows = [(i, t, "en", rng.choice(["a", "b", None]), "clash", 1) for i, t in enumerate(texts)]
    rows += [rows[-1], rows[-1], (rows[-2][0], "another text", None, None, None, None), (None, "no id", None, "a", None, 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def shingles(text, n=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in rows:
        for j, b in rows:
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    found = minhash_dedup.near_duplicates(docs, 3, 85).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        (i, len(s), find(i), i == find(i)) for i, s in rows}
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_one_row_of_each_group_stays(docs):
    kept = minhash_dedup.without_near_duplicates(docs, 3, 85)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len(ids) == len(set(ids)) and None in ids
    assert minhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_sets_that_resemble_nothing_are_not_compared(spark):
    rng = np.random.default_rng(4)
    base = np.arange(400)
    # made-up copies of one set, most of them with a fifth of their values changed
    sets = [np.unique(np.r_[rng.permutation(base)[:400 - new], rng.integers(10 ** 6, 10 ** 12, new)])
            for new in [80] * 60 + [10] * 5]
    rows = spark.createDataFrame([(i, s.tolist()) for i, s in enumerate(sets)], "set_id long, shingles array<long>")
    members = rows.selectExpr("set_id", "1L as cluster", "true as is_rest")
    left = minhash_dedup._with_a_chance(members, rows, 85).collect()
    assert {(r.set_id, r.size) for r in left} == {(i, len(sets[i])) for i in range(60, 65)}


def test_small_blocks_find_the_same_groups(docs, monkeypatch):
    usual = minhash_dedup.near_duplicates(docs, 3, 60).collect()
    monkeypatch.setattr(minhash_dedup, "BLOCK_ROWS", 3)
    monkeypatch.setattr(minhash_dedup, "TILE_ROWS", 2)
    assert sorted(minhash_dedup.near_duplicates(docs, 3, 60).collect(), key=str) == sorted(usual, key=str)


def test_blocks_of_a_cluster_find_exact_links():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 60, 50)) for _ in range(40)]
    i, j = minhash_dedup.similar_rows(sets[:25], sets, 70)
    expected = {(a, b) for a in range(25) for b in range(40)
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 70 * len(np.union1d(sets[a], sets[b]))}
    assert set(zip(i.tolist(), j.tolist())) == expected


def test_source_targets_share_what_the_capped_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 200, None: 30}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_mix.source_targets(df, (5, 2, 1), 3).collect()}
    weights, targets, total = {"a": 5, "b": 2, "c": 1, None: 5}, {}, 1240.0
    while True:  # cap, share the rest again
        left = total - sum(targets.values())
        free = [s for s in sizes if s not in targets]
        over = [s for s in free if left * weights[s] / sum(weights[f] for f in free) > 3 * sizes[s]]
        if not over:
            targets |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
            break
        targets |= {s: 3.0 * sizes[s] for s in over}
    assert found == pytest.approx(targets)


def test_mix_meets_targets_and_repeats(docs):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 2 * source_mix.BLOCK_WORDS for s, t in target.items())
    key = lambda r: (str(r.doc_id), r.row_id, r.taken)
    assert sorted(map(key, rows)) == sorted(map(key, source_mix.mix_sources(docs.repartition(5)).collect()))
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_small_sources_meet_their_targets_to_the_word(spark):
    # made-up texts: sources below, at and just above whole blocks
    sizes = {"a": 1, "b": 250, "c": 256, "d": 257, "e": 700, "f": 2000, "g": 90, None: 513}
    rows = [(i * 10 + k, s, " ".join(f"w{i}.{k}.{j}" for j in range(n // 3 + (n % 3 if k == 0 else 0))))
            for i, (s, n) in enumerate(sizes.items()) for k in range(3)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    assert {r.source: r.source_size for r in found} == sizes
    assert all(abs(taken[r.source] - r.target) <= 0.5 for r in found)


def test_each_epoch_of_a_very_large_source_visits_other_blocks(spark):
    blocks = 40_000_000_000
    order = spark.range(blocks - 5_000, blocks).withColumn("source_key", F.lit("=a")).select(source_mix._permuted(
        F.col("id"), F.lit(blocks), F.lit(0), 17).alias("block"))
    found = [r.block for r in order.collect()]
    assert len(set(found)) == 5_000 and 0 <= min(found) and max(found) < blocks


def test_shards_hold_the_words_taken(docs):
    parts = source_mix.sharded_mix(docs, shards=3).collect()
    assert {r.shard for r in parts} == {0, 1, 2}
    taken, shards_of, filled = defaultdict(int), defaultdict(set), defaultdict(int)
    for r in parts:
        taken[r.row_id] += r.words
        shards_of[r.source, r.slot].add(r.shard)
        filled[r.source, r.slot] += r.words
    assert all(len(s) == 1 for s in shards_of.values()) and max(filled.values()) == source_mix.BLOCK_WORDS
    rows = source_mix.mix_sources(docs).collect()
    copies = Counter(r.row_id for r in rows)
    assert all(r.taken == taken[r.row_id] // copies[r.row_id] for r in rows)


def test_token_counts_equal_the_library(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(docs, path, limit=50).collect()
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found) == sorted(
        (str(i), len(t.encode()), len(model.encode(t)), len(model.encode(t)) > 50) for i, t in texts)


def test_token_records_round_trip(spark, docs, tokenizer_dir):
    path, folder = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), scratch_path(spark, "records-test")
    encode = tokenizers.Tokenizer.from_file(path).encode
    token_records.write_token_records(docs, path, folder, end_id=2, files=3)
    found = sorted(token_records.read_token_records(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == sorted(
        (str(r.doc_id), encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect())
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)


def test_damaged_records_are_noticed():
    record = token_records.framed(b"\x01\x00\x02\x00")
    assert token_records.unframed(record) == b"\x01\x00\x02\x00"
    for i in range(len(record)):
        with pytest.raises(ValueError):
            token_records.unframed(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_bpe_equals_the_library_both_ways(docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    model = tokenizers.Tokenizer.from_file(path)
    found = bpe_codec.decode_documents(bpe_codec.encode_documents(docs, path), path).collect()
    expected = []
    for r in docs.collect():
        ids = model.encode(r.text or "", add_special_tokens=False).ids
        expected.append((str(r.doc_id), ids, model.decode(ids, skip_special_tokens=False)))
    assert sorted((str(r.doc_id), list(r.ids), r.decoded) for r in found) == sorted(expected)


def test_toxicity_is_learned_and_held_out(spark):
    # made-up texts: toxic ones hold an invented insult
    rng = random.Random(2)
    plain = ["".join(rng.choice(["na", "to", "ri", "se", "lu"]) for _ in range(rng.randint(1, 4))) for _ in range(80)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            words[rng.randrange(40)] = words[rng.randrange(40)] = rng.choice(["grobwicht", "zorkmuff"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = labelled.select("doc_id", "text").union(spark.createDataFrame([(None, None), (900, "")], "doc_id long, text string"))
    found = toxicity.score_toxicity(docs, labelled.select("doc_id", "toxic")).collect()
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out]
    assert {r.doc_id for r in held} == {i for i in [*range(600), 900] if zlib.crc32(str(i).encode()) % 5 == 0}
    right = [r.predicted == (r.doc_id % 4 == 0) for r in held if r.doc_id < 600]
    assert sum(right) / len(right) > 0.95
    assert toxicity.score_toxicity(docs, labelled.limit(0)).agg(F.max("predicted")).first()[0] == 0


def test_toxicity_uses_all_sequences_when_workers_get_a_part(spark, monkeypatch):
    # made-up texts: toxic ones hold invented insults, each of them rare
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(2, 6)))
    rows = [(i, " ".join([word("aeinrst") for _ in range(20)] + [word("äßkzö") for _ in range(i % 3 == 0)]), int(i % 3 == 0))
            for i in range(300)]
    labelled = spark.createDataFrame(rows + [(300, None, 0), (301, " ", 0), (0, rows[0][1], 1)],
                                     "doc_id long, text string, toxic int")
    scores = lambda: sorted((r.doc_id, r.score) for r in toxicity.score_toxicity(labelled, labelled).collect())
    whole = scores()
    monkeypatch.setattr(toxicity, "MOST_GRAMS", 100)
    part = scores()
    assert [i for i, _ in part] == [i for i, _ in whole]
    assert [s for _, s in part] == pytest.approx([s for _, s in whole], abs=1e-6)
