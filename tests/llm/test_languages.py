"""Languages of held-out texts, and letter groups against a plain count."""

import random
import zlib
from collections import Counter

import numpy as np

from wayside.llm import languages
from wayside.llm.languages import BITS, GAP, count_groups, learn_profiles, name_languages


def plain_groups(text):
    found = Counter()
    for word in "".join(letter if letter.isalpha() else " " for letter in text.lower()).split():
        padded = f" {word} "
        for size in (1, 2, 3):
            for at in range(len(padded) - size + 1):
                if padded[at:at + size].strip():
                    found[padded[at:at + size]] += 1
    return found


def as_number(letters):
    number = 0
    for letter in letters:
        number = number << BITS | (GAP if letter == " " else ord(letter))
    return number


def test_letter_groups_equal_a_plain_count(monkeypatch):
    for text in ("", " 12 ", "a", "To be, OR not\tto be: é-è 日本語 x1y " * 9, "İstanbul ß"):
        want = {as_number(letters): times for letters, times in plain_groups(text).items()}
        for piece in (languages.PIECE, 7):
            monkeypatch.setattr(languages, "PIECE", piece)
            groups, times = count_groups(text)
            assert dict(zip(groups.tolist(), times.tolist(), strict=True)) == want


def test_languages_of_held_out_documents(spark):
    rng = random.Random(5)
    words = {"pl": "kamień krzyż przy drodze polnej święty wieś kaplica rok stary".split(),
             "en": "stone cross beside the field road saint village chapel year old".split(),
             "de": "stein kreuz neben dem feldweg heiliger dorf kapelle jahr alt über".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(3, 40))), lang) for i, lang in enumerate(rng.choices([*words], k=300))]
    rows += [(300, None, "pl"), (301, "12 + 3", "en"), (302, "the old stone cross", None)]
    found = {row["doc_id"]: row for row in name_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(rows)
    assert all(row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row["score"] <= 1 for i, row in found.items())
    right = [found[i]["lang_pred"] == lang for i, _, lang in rows[:300] if found[i]["held_out"]]
    assert np.mean(right) > 0.95
    assert [found[i]["lang_pred"] for i in (300, 301, 302)] == ["und", "und", "en"]


def test_profiles_list_the_most_frequent_groups_of_all_texts(spark):
    texts = ["ab ab b", "ab", None]
    profile = learn_profiles(spark.createDataFrame([(text, "x") for text in texts], "text string, lang string"))["x"]
    counts = sum((plain_groups(text or "") for text in texts), Counter())
    assert profile == sorted(map(as_number, counts), key=lambda number: (-{as_number(k): v for k, v in counts.items()}[number], number))


def test_odd_rows(spark, odd_docs):
    from pyspark.sql import functions as F

    docs = odd_docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.concat(F.lit("l"), F.col("doc_id") % 2)))
    assert name_languages(docs).count() == docs.count()
    assert name_languages(docs.limit(0)).count() == 0
    unlabelled = name_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {(row["lang_pred"], row["score"]) for row in unlabelled} == {("und", 0.0)}
