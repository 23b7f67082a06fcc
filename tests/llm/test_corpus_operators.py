"""Corpus operators on small rows made up for these tests, odd ones included, against plain computations."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aerolake.llm import katz_model, near_duplicates, nearest_vectors, quality_neighbours, source_mixing, token_counts, toxicity, web_archives, window_packing
from aerolake.llm.files import storage
from aerolake.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i % 97} and{i % 31} the{i % 13}" for i in range(120))
TEXTS = [None, "", " \n\t ", "One", "one two", PROSE, PROSE, PROSE + " more", "a b c a b c a b c", "Line\nLine\n\nother | Line\nLine",
         "<|endoftext|> é 日本 \0 x", "x" * 30_000, ("alpha beta gamma " * 3000).strip()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "s1", 1, "extra"), (3, "One", "s0", 1, "extra")]
    # Columns whose names the operators use for their own results.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, kept string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_tokenizers(docs, no_docs, scratch):
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for _ in range(2):  # the second time from the stored counts
        out = token_counts.count_tokens(docs, tokenizer("word_bpe_49k.json"), scratch + "/cache", normalise=token_counts.single_spaces)
        got = sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens) for r in out.collect())
        assert got == sorted((d if d is not None else -1, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                             for d, t in docs.select("doc_id", "text").collect())
    assert token_counts.count_tokens(no_docs, tokenizer("word_bpe_49k.json"), scratch + "/none").count() == 0


def test_packed_windows_hold_every_token_once(docs, no_docs):
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = window_packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).coalesce(1), tokenizer("byte_bpe_50k.json")).toPandas()
    for doc, parts in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in parts.sort_values("start").ids])
        assert ids.tolist() == whole.encode(TEXTS[doc] or "", add_special_tokens=False).ids + [0]
    by_window = pieces.sort_values("offset").groupby("sequence_id")
    assert (by_window.length.cumsum() - pieces.length == pieces.offset).all()
    assert (by_window.length.sum() < 1024).sum() <= 1 and by_window.length.sum().max() == 1024
    assert window_packing.pack_documents(no_docs, tokenizer("byte_bpe_50k.json")).count() == 0


def test_quality_measures_by_hand(docs, no_docs):
    out = apply_quality_rules(docs).select("doc_id", "text", "measures", "kept").collect()
    for r in out:
        words = WORD.findall(r.text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_repeat_words, m.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert not (r.kept and len(words) < 50)
    assert apply_quality_rules(no_docs).count() == 0


def test_near_duplicates_equal_brute_force(spark, docs, no_docs):
    # A chain: each text shares enough with the next one, but its ends share little. And a group of copies.
    words = [f"w{i}" for i in range(400)]
    chain = [(100 + k, " ".join(words[10 * k:10 * k + 200]), None, 0, "") for k in range(20)] + [(200 + k, PROSE.upper(), None, 0, "") for k in range(50)]
    rows = docs.where("doc_id IS NOT NULL").unionByName(spark.createDataFrame(chain, docs.schema))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.group_near_duplicates(rows, shingle_words=3, threshold=0.85).collect()}
    sets = {}
    for r in rows.collect():
        w = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    least = {i: i for i in sets}
    pairs = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_large_groups_are_split_into_cells(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 4)
    words = [f"w{i}" for i in range(600)]
    rows = spark.createDataFrame([(k, " ".join(words[8 * k:8 * k + 200])) for k in range(40)], "doc_id long, text string")
    out = near_duplicates.group_near_duplicates(rows, shingle_words=3, threshold=0.85).collect()
    assert {r.component_id for r in out} == {0}


def labelled(n):
    """Texts made up for the tests; every third holds an invented insult with a varying ending."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"t{x}" for x in rng.integers(0, 400, 60)) for _ in range(n)]
    bad = np.arange(n) % 3 == 0
    return [t + f" zorkel{i % 41} so zorkel{i % 37}" if b else t for i, (t, b) in enumerate(zip(texts, bad))], bad.astype(float)


def test_toxicity_finds_unseen_endings():
    texts, bad = labelled(600)
    model = toxicity.train(pa.array(texts[:400]), bad[:400])
    score = np.concatenate([model.score(d, b) for _, _, d, b in toxicity.slices(pa.array([t.replace("zorkel", "zorkelx") for t in texts[400:]] + ["", None]))])
    assert ((score[:200] >= 0.3) == bad[400:]).mean() > 0.97 and (score[200:] == 0).all()


def test_quality_votes_follow_neighbours():
    texts, _ = labelled(300)
    poor = np.arange(300) % 4 == 0
    texts = [" ".join(w + "###" for w in t.split()) if p else t for t, p in zip(texts, poor)]
    model = quality_neighbours.fit(pa.array(texts[:200]), 1.0 - poor[:200])
    score = np.concatenate([model.score(d, b) for _, _, d, b in quality_neighbours.slices(pa.array(texts[200:] + ["", None]), lower=False)])
    assert ((score[:100] < 0.3) == poor[200:]).all() and ((0 <= score) & (score <= 1)).all()


def test_classifiers_without_labels(docs, no_docs, spark):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for score in (toxicity.score_toxicity, quality_neighbours.score_quality):
        assert score(docs, labels).count() == docs.count()
        assert score(no_docs, labels).count() == 0


def test_mix_reaches_targets(spark, docs, no_docs):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
                                    (F.col("id") % 50).alias("size")).withColumnRenamed("id", "doc_id")
    out = source_mixing.mix_sources(rows).toPandas()
    by = out.assign(taken=out["size"] * out.repeats).groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by.target.sum() - by["size"].sum()) < 1 and (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 50).all() and out.repeats.max() <= 3
    assert all(0 <= p <= 1 for x in out.positions for p in x)
    assert source_mixing.mix_sources(docs).count() == docs.count() and source_mixing.mix_sources(no_docs).count() == 0


def test_packing_follows_the_training_order(spark, scratch):
    rows = [(i, f"w{i} " * 1500, f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    corpus_pipeline.mix(spark, docs, "").repartition(7).write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    order = [r.doc_id for r in mixed.orderBy("position", "doc_id").collect()]
    pieces = corpus_pipeline.pack(spark, mixed, "").where("start = 0 AND length = 1024").orderBy("sequence_id")
    assert [r.doc_id for r in pieces.collect()] == order


def test_word_model_sums_to_one_and_scores(docs, no_docs):
    out = {r.doc_id: r for r in katz_model.score_texts(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), F.col("doc_id") % 4 != 1).collect()}
    assert {i: r.n_tokens for i, r in out.items()} == {i: len(WORD.findall(t or "")) + 1 for i, t in enumerate(TEXTS)}
    assert all(r.score <= 0 and np.isfinite(r.score) for r in out.values())
    assert katz_model.score_texts(no_docs, F.lit(True)).count() == 0
    counts = np.array([9, 3, 2, 1, 1, 1])
    by_count = np.array([0, 3, 1, 1, 0, 0, 0])
    kept = katz_model.discounts(by_count)
    known = float((kept[np.minimum(counts, 6)] * counts).sum() / 17)
    level = katz_model.WordLevel(17, 6, kept, known)
    words = level.probability(counts)
    assert abs(words.sum() + level.unknown - 1) < 1e-12
    # A context seen 4 times, followed by words 0 and 3.
    share = kept[np.array([3, 1])] * [3, 1] / 4
    factor, backoff = katz_model.context_level(np.array([4]), np.array([share.sum()]), np.array([words[[0, 3]].sum()]))
    assert abs(factor[0] * share.sum() + backoff[0] * (words[[1, 2, 4, 5]].sum() + level.unknown) - 1) < 1e-12


def test_word_model_backs_off_from_trigrams(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.6, 40) % 30) for _ in range(60)] + ["w1 w2 never w1 w2", ""]
    trained = [i % 4 != 1 for i in range(len(texts))]
    sentences = [["<s>", *t.split(), "<s>"] for t in texts]
    grams = [Counter(tuple(s[max(0, i - n):i + 1]) for s, t in zip(sentences, trained) if t for i in range(max(n, 1), len(s))) for n in range(3)]
    kept = [katz_model.discounts(np.array([sum(c == r for c in g.values()) for r in range(7)])) for g in grams]
    total = sum(grams[0].values())
    level = katz_model.WordLevel(total, len(grams[0]), kept[0], sum(kept[0][min(c, 6)] * c for c in grams[0].values()) / total)

    def chance(gram):
        n = len(gram) - 1
        if not n:
            return float(level.probability(np.array([grams[0][gram]]))[0])
        after = {g: c for g, c in grams[n].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        count = sum(after.values())
        share = {g: kept[n][min(c, 6)] * c / count for g, c in after.items()}
        free = max(1 - sum(share.values()), 1 / (count + 1))
        if gram in after:
            return share[gram] * (1 - free) / sum(share.values())
        return free * chance(gram[1:]) / (1 - sum(chance(g[1:]) for g in after))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for r in katz_model.score_texts(docs, F.col("doc_id") % 4 != 1).collect():
        s = sentences[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(tuple(s[max(0, i - 2):i + 1]))) for i in range(1, len(s))), abs=1e-8)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = np.round(rng.normal(size=(600, 16)), 1)
    x[50:60] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (700, [0.0] * 16), (800, [float("nan")] * 16), (900, [None] * 16), (1000, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 100 == 0, block=250, query_block=3).toPandas()
    x = x.astype(np.float32).astype(float)
    assert set(got.query_id) == {0, 100, 200, 300, 400, 500}
    for q, found in got.groupby("query_id"):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        d[q] = np.inf
        assert found.sort_values("rank").vec_id.tolist() == np.lexsort((np.arange(600), d))[:10].tolist()
    assert nearest_vectors.nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://www.b.example/x?q=1", "<p>é</p>"), (2, "http://a.example/", "<p>é</p>"), (3, None, None), (4, "not a url \n", ""),
             (5, "http://b.example/x?q=1", "other"), (None, "http://c.example:99/", "last")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = web_archives.write_index(web_archives.write_archives(table, scratch), scratch, block_lines=2)
    rows = web_archives.find_captures(index, scratch, table).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(pages)
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    asked = spark.createDataFrame([("https://b.example/x?q=1",), ("http://b.example/x?q=1",), ("http://none.example/",)], "url string")
    assert sorted((r.page_id, r.payload) for r in web_archives.find_captures(index, scratch, asked).collect()) == [(1, None), (5, b"other")]


def test_captures_of_one_url_are_found_in_all_their_blocks(spark, scratch):
    pages = spark.range(300).selectExpr("id AS page_id", "if(id % 3 = 0, 'http://m.example/', concat('http://', id % 7, '.example/', id)) AS url",
                                        "cast(id % 50 AS string) AS html")
    index = web_archives.write_index(web_archives.write_archives(pages, scratch), scratch, block_lines=4)
    hot = web_archives.find_captures(index, scratch, spark.createDataFrame([("http://m.example/",)], "url string"))
    assert sorted(r.page_id for r in hot.collect()) == list(range(0, 300, 3))
    assert sorted(r.page_id for r in web_archives.find_captures(index, scratch, pages).collect()) == list(range(300))
    assert web_archives.find_captures(index, scratch, pages.limit(0)).count() == 0


def test_files_are_opened_by_hadoop_names_too(tmp_path):
    (tmp_path / "a b").mkdir()
    for folder in (str(tmp_path), f"file:{tmp_path}", f"file://{tmp_path}"):
        files, root = storage(folder)
        assert root == str(tmp_path) and files.get_file_info(f"{root}/a b").is_file is False
    files, root = storage("s3a://bucket/checkpoints?region=eu-central-1")
    assert (files.type_name, root) == ("s3", "bucket/checkpoints")


def test_packing_takes_white_space_of_any_length(spark):
    texts = ["a" + " " * 1_000_001 + "b", "\n" * 1_000_001]
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = window_packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer("byte_bpe_50k.json")).toPandas()
    for doc, parts in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in parts.sort_values("start").ids])
        assert ids.tolist() == whole.encode(texts[doc], add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module")
def stored_docs(spark, tmp_path_factory):
    """Prose, insults and odd rows made up for these tests, with columns named like the operators' results."""
    rng = random.Random(8)
    nouns = [a + b + c for a in ("ri", "mo", "tel", "san", "ber") for b in ("ver", "lan", "dor", "ti") for c in ("", "ge", "st", "ra")]
    good = [" ".join(rng.choice(["the", "of", "and", "to", "was"]) if k % 3 else rng.choice(nouns) for k in range(120)) + "." for _ in range(30)]
    bad = [f"{x} you vile scumbag, stupid vile scumbag" for x in good]
    rows = [(i, t, "s1") for i, t in enumerate(good + bad)]
    rows += [(None, good[3], None), (None, good[3], None), (None, " ".join(sorted(good[4].split())), "s2"), (5, good[5], "s1"), (None, None, None), (71, "", "s1")]
    base = str(tmp_path_factory.mktemp("corpus"))
    names = "doc_id long, text string, source string"
    extra = ["toxicity", "kept", "measures", "size", "positions", "target", "training", "n_shingles"]
    docs = spark.createDataFrame(rows, names)
    for name in extra:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.coalesce(F.col("doc_id").cast("string"), F.lit("?"))))
    docs.repartition(3).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 30)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, spark.read.parquet(f"{base}/documents.parquet")


def untouched(out, docs):
    assert out.columns[:len(docs.columns)] == docs.columns
    for r in out.collect():
        key = "?" if r.doc_id is None else str(r.doc_id)
        assert (r.toxicity, r.kept, r["size"], r.positions) == ("toxicity" + key, "kept" + key, "size" + key, "positions" + key)


def test_toxicity_stage_drops_insults_only(spark, stored_docs):
    base, docs = stored_docs
    out = corpus_pipeline.drop_toxic(spark, docs, base)
    untouched(out, docs)
    assert out.where("doc_id BETWEEN 30 AND 59").count() == 0 and out.where("doc_id < 30").count() == 31 and out.where("doc_id IS NULL").count() == 4


def test_quality_stage_keeps_prose_and_every_column(spark, stored_docs):
    base, docs = stored_docs
    out = corpus_pipeline.drop_poor(spark, docs, base)
    untouched(out, docs)
    assert out.where("doc_id < 30").count() == 31 and out.where("coalesce(text, '') = ''").count() == 0


def test_near_duplicate_stage_keeps_one_of_each_group(spark, stored_docs):
    base, docs = stored_docs
    docs = docs.where("coalesce(doc_id, 0) < 30")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, base)
    untouched(out, docs)
    rows = out.collect()
    # All 30 texts, the sorted one and the one without text; no text twice, whatever its rows' ids.
    assert len(rows) == len({r.text for r in rows}) == 32


def test_mix_and_pack_stages_carry_every_taken_document(spark, stored_docs):
    base, docs = stored_docs
    mixed = corpus_pipeline.mix(spark, docs, base)
    untouched(mixed, docs)
    taken = mixed.where("doc_id IS NOT NULL").select("doc_id").distinct().count()
    assert mixed.columns[-1] == "position" and taken > 30
    assert corpus_pipeline.pack(spark, mixed, base).where("doc_id IS NOT NULL").select("doc_id").distinct().count() == taken


def test_pipeline_runs_all_stages(spark, stored_docs):
    assert corpus_pipeline.run(spark, stored_docs[0]).count() > 0


def test_word_model_keeps_ids_that_have_none_or_many_digits(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a b"), (None, "a b c")], "doc_id long, text string").coalesce(1)
    assert {(r.doc_id, r.n_tokens) for r in katz_model.score_texts(docs, F.lit(True)).collect()} == {(2**60 + 1, 3), (None, 4)}
