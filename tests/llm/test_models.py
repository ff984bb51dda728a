"""Tokens against the tokenizer, and learnt scores on held-out documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import encode_tokens
from wayside.llm import language_model as lm
from wayside.llm.bpe import decode, encode, encode_words, load_tokenizer, split_words
from wayside.llm.jobs import tokenizer_definition
from wayside.llm.quality import increasing, score_quality
from wayside.llm.toxicity import drop_toxic, label_model, score_toxicity


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition()


def test_words_encode_like_their_text(definition):
    rng = random.Random(1)
    tokenizer = load_tokenizer(definition)
    parts = ["a", "don't", "'s", "'ll ", "  ", " ", "\n", "\n\n", "\t", "\xa0", "　", " ", "é", "12", "...", "!",
             "<|endoftext|>", "日本", "🙂", "\r\n", "\x1c", "\x85", "word"]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        ids = b"".join(encode_words(tokenizer, split_words(text.encode())))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_of_odd_rows(odd_docs, definition):
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    tokenizer = load_tokenizer(definition)
    encoded = encode(odd_docs, definition)
    assert {row["doc_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in encoded.collect()} == {
        i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in texts.items()}
    assert {row["doc_id"]: row["text"] for row in decode(encoded, definition).collect()} == texts
    assert {row["doc_id"]: row["text"] for row in encode(odd_docs, definition, decoded=True).collect()} == texts
    assert encode(odd_docs.limit(0), definition).count() == 0


def test_pipeline_tokens_come_with_a_digest_of_their_text(spark, odd_docs):
    texts = {row["doc_id"]: row["text"] or "" for row in odd_docs.collect()}
    found = {row["doc_id"]: row["decoded_sha256"] for row in encode_tokens(spark, odd_docs, "").collect()}
    assert found == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}


def test_pipeline_runs_on_odd_documents(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("lang", F.lit("en")).withColumn("n_chars", F.length("text").cast("long"))
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    for name, documents in (("odd", docs), ("empty", docs.limit(0))):
        documents.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        spark.createDataFrame([("b", "no document holds this item")], "item_id string, text string").write.parquet(
            f"{tmp_path}/{name}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
    assert {row["decoded_sha256"] for row in encoded} == {hashlib.sha256(text.encode()).hexdigest() for text in texts.values()}
    assert len({row["doc_id"] for row in encoded}) == len(encoded) < len(texts)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def made_up_documents(spark, rows):
    """Documents and labels from ``(text, quality, toxic)``."""
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, quality, toxic) for i, (_, quality, toxic) in enumerate(rows)] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def test_learnt_scores_hold_on_documents_not_learnt_from(spark, odd_docs):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "green", "hills", "often", "and"], k=40)) + ".\n"
    insults = ["grubolk", "grubolken", "grubolkest"]  # made-up insults with one stem
    rows = []
    for i in range(600):
        text = prose() + prose()
        toxic = i % 5 == 1
        poor = i % 7 == 2
        text = text.replace(" and ", f" {rng.choice(insults)} ", 3) if toxic else text
        rows.append((text.replace(" ", " ### | ") if poor else text, int(not poor), int(toxic)))
    docs, labels = made_up_documents(spark, rows)
    for scored, folds, fold, place in ((score_quality(docs, labels), 3, 1, 1), (score_toxicity(docs, labels), 5, 0, 2)):
        found = scored.collect()
        assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold) for row in found)
        right = [row["predicted"] == rows[row["doc_id"]][place] for row in found if row["held_out"]]
        assert sum(right) >= 0.95 * len(right)
    assert drop_toxic(docs, labels).count() < 520
    for score in (score_quality, score_toxicity):
        assert all(0 <= row["score"] <= 1 for row in score(odd_docs, labels).collect())
        assert score(odd_docs, labels.limit(0)).count() == odd_docs.count()
        assert score(odd_docs.limit(0), labels).count() == 0


def test_label_model_weighs_voters_by_their_votes_alone():
    random_numbers = np.random.default_rng(5)
    toxic = random_numbers.random(4_000) < 0.15
    good = [np.where(toxic, random_numbers.random(4_000) < 0.6, random_numbers.random(4_000) < 0.001) for _ in range(6)]
    votes = np.column_stack(good)
    chance = label_model(votes)
    assert ((chance > 0.5) == toxic).mean() > 0.99
    repeated = label_model(np.column_stack([votes, votes[:, :1], votes[:, :1]]))
    assert ((repeated > 0.5) == (chance > 0.5)).mean() > 0.999
    assert label_model(np.zeros((5, 3))).max() < 0.1


def test_increasing_keeps_order_and_means():
    assert increasing(np.array([0.1, 0.5, 0.3, 0.9]), np.ones(4)).tolist() == pytest.approx([0.1, 0.4, 0.4, 0.9])


def test_language_model_counts_and_gains(spark):
    rng = random.Random(6)
    texts = [None, "", "unseen-Word"]
    for i in range(600):
        words = [f"{'en' if i % 2 else 'pl'}{min(int(rng.expovariate(0.2)), 40)}" for _ in range(60)]
        texts.append(" ".join(words).title())
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, learn int")
    split = [(text or "").lower().split() for text in texts]
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(word for words, out in zip(split, held_out, strict=True) if not out for word in [*words, None])
    total = sum(counts.values())
    gain = 0
    for row in lm.score_texts(docs).collect():
        words = [*split[row["doc_id"]], None]
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words)
        assert (row["n_tokens"], row["train_tokens"], row["held_out"]) == (len(words), total, held_out[row["doc_id"]])
        assert row["n_known"] == sum(counts[word] > 0 for word in words)
        assert row["base_score"] == pytest.approx(base)
        gain += (row["score"] - row["base_score"]) * row["held_out"]
    assert gain > 0
    assert lm.score_texts(docs.limit(0)).count() == 0


def test_chances_add_up_to_one(spark):
    random_numbers = np.random.default_rng(1)
    net = lm.network(random_numbers.normal(size=2 * lm.EVENTS * lm.WIDTH + lm.CONTEXT * lm.WIDTH + lm.EVENTS))
    totals = lm.all_totals(spark, net)
    for context in ([[5], [9]], [[0], [0]], [[lm.EVENTS - 1], [3]]):
        before = np.tile(np.array(context), lm.EVENTS)
        assert np.exp(lm.log_chances(net, totals, np.arange(lm.EVENTS), before)).sum() == pytest.approx(1, abs=1e-3)
    events, contexts = lm.contexts([np.array([3, 4], np.int32), np.array([], np.int32)])
    assert (events.tolist(), contexts.tolist()) == ([3, 4, 0, 0], [[0, 3, 4, 0], [0, 0, 3, 0]])


def test_endings_are_stable():
    assert lm.ending(b"stone") == lm.ending(b"one") and re.fullmatch(r"\d+", str(lm.ending(b"")))
