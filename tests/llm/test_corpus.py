"""The corpus operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import (
    components,
    embedding_dedup,
    exact_dedup,
    exchange,
    jaccard_join,
    language,
    masked_lm,
    mixing,
    packing,
    sharding,
    substring_dedup,
)
from ledgerframe.llm.common import new_path
from ledgerframe.llm.hashing import window_hashes

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, score int"


def made_up_texts() -> list[tuple]:
    """Random prose with exact and near copies, a passage that many texts share, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgéöñ", k=rng.randint(2, 8))) for _ in range(800)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = []
    for i in range(60):
        text = rng.choices(words, k=rng.randint(1, 250))
        texts.append(" ".join(text))
        if i % 4 == 0:
            texts.append(" ".join(text).replace(" ", "\t\n", 3))
        if i % 3 == 0:
            for _ in range(4):
                changed = list(text)
                for _ in range(rng.randint(0, 6)):
                    changed[rng.randrange(len(changed))] = rng.choice(words)
                texts.append(" ".join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
        if i % 5 == 0:
            texts.append(f"{' '.join(text[:40])} {passage} {rng.choice(words)}")
    texts += [None, None, "", "", " \n ", "a b c", "A b\tc", "c b a", "ab" * 150_000, "x" * 199, "y" * 200, "z" * 201]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "own", i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows and a NULL id."""
    return spark.createDataFrame([(1, "same text", None, None, None, None)] * 2 + [(None, "same text", None, None, None, None), (None, None, None, None, None, None)], SCHEMA)


def grouped(n: int, linked) -> list[int]:
    """The smallest member of each node's component."""
    top = list(range(n))

    def find(x: int) -> int:
        while top[x] != x:
            x = top[x]
        return x

    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = sorted((find(a), find(b)))
                top[y] = x
    return [find(x) for x in range(n)]


def test_near_duplicates_equal_brute_force(docs):
    rows = sorted(docs.select("doc_id", "text").collect())
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(small))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    want = grouped(len(rows), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    got = sorted(jaccard_join.near_duplicates(docs).collect())
    assert [tuple(r) for r in got] == [(i, len(s), c) for (i, _), s, c in zip(rows, sets, want, strict=True)]
    stay = jaccard_join.drop_near_duplicates(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.select("doc_id").collect()) == sorted(set(want))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(139, 50_000), (7, 7), (8, 7), (60, 61), (61, 62), (62, 60)]
    random.Random(1).shuffle(edges)
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(100, 140), 50_000], 100), **dict.fromkeys([60, 61, 62], 60)}


def test_repeated_passages_equal_brute_force(docs):
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    counts = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        text = texts[r.doc_id]
        removed = np.zeros(len(text) + 1, int)
        for i in range(len(text) - 199):
            if counts[text[i : i + 200]] > 1:
                removed[i] += 1
                removed[i + 200] -= 1
        removed = np.cumsum(removed)[: len(text)] > 0
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~removed].tobytes()
        assert len(r.spans) == np.count_nonzero(np.diff(removed.astype(int), prepend=0) == 1)


def test_passages_with_equal_short_keys_stay(spark):
    # Made up so that the two texts differ but agree in the part and the 40 bits that are compared first.
    rest = " this sentence is the same in both texts, but it is too short to count as a passage of its own; it only brings the two texts near each other, so that their beginnings are compared as well, up "
    texts = [f"{n:08d}{rest}" for n in (4826446, 9386186)]
    hashes = np.concatenate([window_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0]), 200) for t in texts])
    assert len(set(exchange.parts_of(hashes, 8))) == 1 and len(set(hashes & np.uint64((1 << exchange.KEY_BITS) - 1))) == 1
    rows = [*enumerate(texts), (2, "x" * 250)]
    kept = {r.doc_id: bytes(r.kept).decode() for r in substring_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: ""}


def test_difference_cover():
    assert {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(substring_dedup.PERIOD))


def test_exact_copies_within_and_across_batches(spark, docs, odd_docs):
    path = new_path(spark, "index-test")
    by_text = defaultdict(list)
    for r in docs.collect():
        by_text[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "").encode()).hexdigest()].append(r.doc_id)
    # The first run fails before its result is stored, so it does not count.
    exact_dedup.mark_copies(docs, exact_dedup.DigestIndex(spark, path))
    index = exact_dedup.DigestIndex(spark, path)
    got = exact_dedup.mark_copies(docs, index).collect()
    index.finish()
    assert sorted(got) == sorted((i, min(ids), len(ids), i == min(ids), digest) for digest, ids in by_text.items() for i in ids)
    again = exact_dedup.mark_copies(docs, exact_dedup.DigestIndex(spark, path))
    assert again.where("kept").isEmpty() and again.count() == len(got)
    assert exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, path)).isEmpty()
    fresh = exact_dedup.drop_copies(docs, exact_dedup.DigestIndex(spark, new_path(spark, "index-test")))
    assert fresh.columns == docs.columns and sorted(r.doc_id for r in fresh.collect()) == sorted(min(ids) for ids in by_text.values())
    odd = exact_dedup.mark_copies(odd_docs, exact_dedup.DigestIndex(spark, new_path(spark, "index-test"))).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in odd) == [(0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True)]


def test_shingles_of_very_many_parts_are_found(spark):
    """Part numbers above 65,536, as a corpus of a terabyte has."""
    keys = (np.arange(70_000, 70_008, dtype=np.uint64) << np.uint64(exchange.KEY_BITS)) + np.uint64(5)
    sets = [(1, 8, keys), (2, 8, np.concatenate([keys[:7], keys[7:] + np.uint64(1)])), (3, 8, keys + np.uint64(1))]
    live = spark.createDataFrame([(i, n, bytearray(exchange.pack_keys(k, jaccard_join.WIDTH))) for i, n, k in sets], "set_id bigint, size bigint, shingles binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a bigint, b bigint")
    assert sorted(map(tuple, jaccard_join._verified(pairs, live, 75).collect())) == [(1, 2)]


def test_reopened_index_keeps_its_buckets(spark):
    texts = spark.range(200).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    path = new_path(spark, "digest-index")
    index = exact_dedup.DigestIndex(spark, path, 8)
    assert exact_dedup.drop_copies(texts, index).count() == 200
    index.finish()
    # Forgets the table but not its files, as a session without a lasting catalog does.
    spark.sql(f"DROP TABLE `{index.table}`")
    assert exact_dedup.drop_copies(texts, exact_dedup.DigestIndex(spark, path, 3)).isEmpty()


def test_mix_reaches_target_shares(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'0123456789' AS text", "CASE WHEN id % 10 < 8 THEN 'big' WHEN id % 10 = 8 THEN 'small' END AS source")
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights, copy_column="copy_no")
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", None}
    assert counts["big"] == pytest.approx(5_000, rel=0.06) and counts[None] == pytest.approx(15_000, rel=0.06)
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(rows.repartition(3), weights, copy_column="copy_no").collect())
    # Counts of the rare source follow a Poisson distribution with mean 7.5: mean and variance agree.
    repeats = [r["count"] for r in mixed.where("source IS NULL").groupBy("doc_id").count().collect()]
    repeats += [0] * (2_000 - len(repeats))
    assert np.mean(repeats) == pytest.approx(np.var(repeats), rel=0.15)
    order = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert abs(np.corrcoef(np.arange(len(order)), order)[0, 1]) < 0.05


def test_bucket_limits_are_optimal():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.choice(np.arange(1, 60), 9, replace=False))
    counts = rng.integers(1, 20, 9)

    def padded(limits: list[int]) -> int:
        return sum(int(c) * min(x for x in limits if x >= n) for n, c in zip(lengths, counts, strict=True))

    from itertools import combinations
    best = min(padded([*map(int, some), int(lengths[-1])]) for some in combinations(lengths[:-1], 2))
    assert padded(packing.best_limits(lengths, counts, 3)) == best
    assert packing.best_limits(lengths, counts, 50) == lengths.tolist()


def test_batches_keep_the_budget(docs):
    rows = packing.pack_batches(docs, buckets=6, token_budget=5_000).collect()
    sizes = {r.doc_id: len((r.text or "").encode()) + 1 for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in rows} == sizes and len(rows) == len(sizes)
    batches = defaultdict(list)
    for r in rows:
        batches[r.batch_id].append(r)
    for batch in batches.values():
        assert len({r.bucket_limit for r in batch}) == 1 and sorted(r.place for r in batch) == list(range(len(batch)))
        assert all(r.n_tokens <= r.bucket_limit for r in batch)
        assert len(batch) == 1 or len(batch) * batch[0].bucket_limit <= 5_000


def test_shards(docs):
    rows = sharding.shard_documents(docs, 5).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    keys = np.random.default_rng(0).integers(0, 2**63, 100_000).astype(np.uint64)
    moved = sharding.jump_hash(keys, 10) != sharding.jump_hash(keys, 11)
    assert moved.mean() == pytest.approx(1 / 11, rel=0.05) and (sharding.jump_hash(keys, 11)[moved] == 10).all()


def test_phrases_equal_plain_parsing():
    rng = random.Random(3)
    sample, text = ("".join(rng.choices("abc ", k=n)) for n in (300, 700))
    codes, parsed = language.encode(text), language.encode(sample)
    known, phrases, start = bytes(parsed), 0, 0
    for end in range(1, len(codes) + 1):
        if end - start > 1 and bytes(codes[start:end]) not in known:
            phrases, start = phrases + 1, end - 1
    assert language.count_phrases(codes[:, None], language.automaton(parsed)).tolist() == [phrases + 1]


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = language.document_languages(spark, sf001).where("held_out").join(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97


def test_rare_language_leaves_other_samples_whole(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    rare = spark.createDataFrame([(-1, "Kissa istuu matolla ja katselee lintuja.", "fi")], docs.schema)
    samples, more = language.sample_texts(docs), language.sample_texts(docs.union(rare))
    assert more.pop("fi") and more == samples and min(map(len, samples.values())) > 10_000


def test_keeping_one_language_and_filling_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    blanked = docs.withColumn("lang", F.expr("CASE WHEN doc_id % 3 > 0 THEN lang END"))
    german = language.keep_languages(blanked, ["de"])
    truth = docs.select("doc_id", F.col("lang").alias("true_lang"))
    judged = german.join(truth, "doc_id").agg(F.count("*").alias("n"), F.count_if(F.expr("true_lang = 'de'")).alias("right"), F.count_if(F.expr("lang IS NULL")).alias("blank")).first()
    assert judged.right > 0.97 * max(judged.n, docs.where("lang = 'de'").count()) and judged.blank == 0


def test_language_of_odd_texts(spark, docs):
    samples = {"xx": language.encode("the cat sat on the mat " * 20).tobytes(), "yy": language.encode("le chat est sur la table " * 20).tobytes()}
    rows = spark.createDataFrame([(1, None, 5), (2, "12 %%", 5), (3, "THE CAT", 5), (4, "la table. " * 5000, 5), (4, "Привет", 5)], "doc_id int, text string, score int")
    assert [r.lang_pred for r in language.identify(rows, samples).orderBy("doc_id").collect()][:4] == ["und", "und", "xx", "yy"]
    assert language.identify(rows, {}).where("lang_pred <> 'und'").isEmpty()
    kept = language.keep_languages(docs)
    assert kept.columns == docs.columns and kept.count() == docs.where(r"text RLIKE '\\p{L}'").count()
    for label in ("NULL", "'und'"):
        unlabelled = docs.withColumn("lang", F.expr(f"CAST({label} AS string)"))
        assert language.keep_languages(unlabelled).count() == kept.count() > 0
    with pytest.raises(ValueError):
        language.keep_languages(docs, ["unheard-of"])


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    vectors = [*base, *(base[:30] + rng.normal(size=(30, 16)) * 0.2), *base[:5], *(base[:5] * 3)]
    rows = [(i, [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<float>")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, recall=1.0).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    want = grouped(len(rows), lambda a, b: linked[a, b])
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(rows))] == [(linked[i].sum() - 1, c, c == i) for i, c in enumerate(want)]
    assert all((got[1000 + i].n_links, got[1000 + i].component_id) == (0, 1000 + i) for i in range(len(odd)))


def test_vector_recall(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/../sf0.1/embeddings.parquet")
    found = embedding_dedup.near_duplicate_vectors(rows).agg({"n_links": "sum"}).first()[0]
    unit = np.array([r.embedding for r in rows.collect()], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert found >= 0.9 * ((unit @ unit.T >= 0.95).sum() - len(unit))


def test_masked_likelihood_prefers_real_order(spark, sf001, docs):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    learn, held = texts.where("doc_id % 5 <> 0"), texts.where("doc_id % 5 = 0")
    network = masked_lm.train(learn)
    frequencies = masked_lm.Network.start(masked_lm.class_counts(learn))
    total = lambda network, rows: masked_lm.score(rows, network).agg({"log_likelihood": "sum"}).first()[0]
    assert total(network, held) > total(frequencies, held)
    odd = {r.doc_id: r for r in masked_lm.score(docs, network).collect()}
    for r in docs.collect():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert odd[r.doc_id].n_words == words and (odd[r.doc_id].per_word is None) == (words == 0)


def test_rounds_mask_every_word_once():
    texts = pa.array(["one", None, "two words", "", "now three words", "a text of more words than the others have"] * 3)
    for classes, bounds, _ in masked_lm.class_runs(texts):
        for rounds in (1, 2, 5):
            masked = np.concatenate([masked_lm.masked_words(bounds, k, rounds) for k in range(rounds)])
            assert sorted(masked) == np.flatnonzero(classes != masked_lm.GAP).tolist()


def test_network_probabilities_sum_to_one():
    network = masked_lm.Network.start(np.arange(masked_lm.CLASSES))
    classes = np.array([5, 17, 900])
    total = 0.0
    for guess in range(masked_lm.CLASSES):
        classes[1] = guess
        total += np.exp(network.log_probabilities(classes)[1])
    assert total == pytest.approx(1, abs=1e-3)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert jaccard_join.near_duplicates(none).isEmpty()
    assert substring_dedup.remove_repeated_passages(none).isEmpty()
    assert exact_dedup.mark_copies(none, exact_dedup.DigestIndex(spark, new_path(spark, "index-test"))).isEmpty()
    assert mixing.mix_sources(none).isEmpty()
    assert packing.pack_batches(none).isEmpty()
    assert sharding.shard_documents(none).isEmpty()
    assert language.keep_languages(none).isEmpty()
    assert masked_lm.score(none, masked_lm.train(none)).isEmpty()
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()


def test_repeated_rows_and_missing_ids(odd_docs):
    assert sorted(r.component_id or 0 for r in jaccard_join.near_duplicates(odd_docs).collect()) == [0, 1, 1, 1]
    assert substring_dedup.remove_repeated_passages(odd_docs).count() == 4
    assert packing.pack_batches(odd_docs).count() == 4
    assert sharding.shard_documents(odd_docs).count() == 4
    assert mixing.mix_sources(odd_docs).columns == odd_docs.columns
