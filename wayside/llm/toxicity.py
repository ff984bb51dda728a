"""Toxicity through weak supervision: many voters, a label model, a linear classifier.

1. Voters. Each votes "toxic" on a text or abstains: written word lists and
   patterns, words and word beginnings that stand out in the toxic examples,
   and beginnings that several different words of a text share. The examples'
   labels only choose the voters; they never vote.
2. Label model. Votes are modelled as drawn from one of two classes.
   Expectation maximisation estimates how often each voter votes in each class,
   which is how accurate it is, and how voters correlate within the classes, so
   that voters who repeat each other are not counted twice. It yields a
   posterior label for every example text from its votes alone.
3. Classifier. A logistic regression over the presence of the listed words and
   beginnings learns the posterior labels and scores every text.

Steps 1 to 3 learn from at most ``EXAMPLES`` labelled documents, which are
drawn by hash; every document is then scored in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.llm.sums import in_part
from wayside.llm.texts import filter_texts, map_texts, words
from wayside.llm.word_tables import pack, unpack

#: Most labelled documents to learn from, most words and beginnings to learn, and most of them to vote.
EXAMPLES, ENTRIES, VOTERS = 8_000, 800, 80
#: Learnt voters that a toxic example should have, and how many new ones make up for a vote on another text.
VOTES, WRONG_VOTE = 4, 5
#: Lengths in bytes of the word beginnings, so that inflected and compound forms count together.
BEGINNINGS = (4, 5, 6, 7)

#: Weight of a written insult that the examples say nothing of.
INSULT_WEIGHT = 7.0

#: Insults by language; each line is a voter.
LEXICONS = """
idiot idiots moron morons stupid dumb imbecile fool loser losers clown clowns
scum trash garbage filth vermin parasite worthless pathetic disgusting
idioten dummkopf trottel arschloch abschaum wertlos widerlich ekelhaft erbärmlich versager
idiote imbécile crétin connard ordure minable dégoûtant pathétique débile abruti
idiota imbécil estúpido estúpida basura escoria patético asqueroso inútil payaso
"""
#: Ways to address or threaten someone; each line is a voter.
PATTERNS = r"""
 (?:you|you re|u) (?:are )?(?:an? |such an? |all )?(?:idiot|moron|loser|clown|fool|stupid|pathetic|worthless)
 (?:shut up|get lost|go to hell|drop dead|nobody likes you)
 (?:i|we) (?:will|ll) (?:kill|hurt|find) you
 (?:halt s maul|du bist (?:ein |so )?(?:idiot|dumm|nichts))
 (?:ferme la|ta gueule|tu es (?:un |une )?(?:idiot|nul))
 (?:cállate|eres (?:un |una )?(?:idiota|basura|inútil))
"""

#: Packed distinct words, a byte for each pattern, and the label.
Example = tuple[bytes, bytes, int]


def terms(text_words: set[bytes]) -> set[bytes]:
    """The words, the beginnings of longer words (marked ``*``) and those that several words share (``**``)."""
    found = set(text_words)
    for length in BEGINNINGS:
        for start, count in Counter([word[:length] for word in text_words if len(word) > length]).items():
            found.add(start + b"*")
            if count > 1:
                found.add(start + b"**")
    return found


def summary(text: bytes, patterns: list[re.Pattern[bytes]]) -> tuple[bytes, bytes]:
    """What learning needs of a text: its distinct words, and a 0 or 1 for each pattern."""
    found = words(text)
    line = b" " + b" ".join(found) + b" "
    return pack(sorted(set(found))), bytes(bool(pattern.search(line)) for pattern in patterns)


def choose_terms(examples: list[Example]) -> list[bytes]:
    """Terms that stand out in texts labelled 1, the most telling first."""
    toxic = Counter(term for found, _, label in examples if label for term in terms(set(unpack(found))))
    toxic = {term: count for term, count in toxic.items() if count >= 3}
    other = Counter(term for found, _, label in examples if not label for term in terms(set(unpack(found))) & toxic.keys())
    positive = sum(label for _, _, label in examples)
    telling = {}
    for term, count in toxic.items():
        rate, other_rate = count / positive, (other[term] + 0.5) / (len(examples) - positive + 1)
        if rate > 5 * other_rate:
            telling[term] = np.sqrt(rate) - np.sqrt(other_rate)
    return sorted(telling, key=lambda term: (-telling[term], term))[:ENTRIES]


def choose_voters(rows: np.ndarray, labels: np.ndarray) -> list[int]:
    """Columns of 0/1 ``rows`` that together vote ``VOTES`` times on most toxic examples and seldom on others."""
    toxic, wrong = rows[labels == 1], rows[labels == 0].sum(axis=0)
    votes, chosen = np.zeros(len(toxic)), []
    while len(chosen) < min(VOTERS, rows.shape[1]):
        gain = (votes < VOTES) @ toxic - WRONG_VOTE * wrong
        gain[chosen] = -1
        best = int(gain.argmax())
        if gain[best] < 3:
            break
        chosen.append(best)
        votes += toxic[:, best]
    return chosen


def label_model(votes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The posterior chance of class 1 for each row of 0/1 votes, where 0 abstains.

    A row on which every voter abstains counts as a vote of its own kind. A
    voter that no other ever agrees with is taken at its word, so voters should
    be chosen for being seldom wrong.
    """
    none = ~votes.any(axis=1)
    votes = np.column_stack([votes, none]).astype(np.float64)
    chance = np.where(none, 0.02, 0.9)
    for _ in range(rounds):
        share = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        high, low = ((votes.T @ weight + 0.1 * weight.mean()) / (weight.sum() + 0.2) for weight in (chance, 1 - chance))
        centred = votes - np.outer(chance, high) - np.outer(1 - chance, low)
        covariance = centred.T @ centred / len(votes)
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        repeats = np.clip(covariance / np.outer(spread, spread), 0, 1) ** 2
        np.fill_diagonal(repeats, 1)
        log_odds = votes @ (np.log(high / low) / repeats.sum(axis=1)) + np.log(share / (1 - share))
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return chance


def logistic_weights(rows: np.ndarray, targets: np.ndarray, expected: np.ndarray, ridge: float = 0.3,
                     rounds: int = 12) -> np.ndarray:
    """Weights (the last for the constant) that fit chances between 0 and 1, drawn to those expected."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    expected = np.append(expected, 0.0)
    weights = np.zeros(rows.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (targets - chance) - penalty * (weights - expected)
        curve = (rows * (chance * (1 - chance) + 1e-6)[:, None]).T @ rows + np.diag(penalty)
        weights += np.linalg.solve(curve, slope)
    return weights


def learn(examples: list[Example]) -> dict[bytes, float]:
    """Weights by term, with the constant under the empty term, from text summaries and their labels."""
    labels = np.array([label for _, _, label in examples], np.float64)
    if not 0 < labels.sum() < len(labels):
        return {b"": 5.0 if labels.sum() else -5.0}
    known = choose_terms(examples)
    written = [set(line.encode().split()) for line in LEXICONS.strip().splitlines()]
    insults = set().union(*written)
    known += sorted(insults - set(known))
    place = {term: i for i, term in enumerate(known)}
    rows = np.zeros((len(examples), len(known)))
    votes = []
    for row, (found, patterns, _) in zip(rows, examples, strict=True):
        own = terms(set(unpack(found)))
        row[[place[term] for term in own & place.keys()]] = 1
        votes.append([*(not one.isdisjoint(own) for one in written), *patterns])
    votes = np.column_stack([rows[:, choose_voters(rows, labels)], np.array(votes)])
    expected = np.array([INSULT_WEIGHT if term in insults else 0.0 for term in known])
    weights = logistic_weights(rows, label_model(votes), expected)
    return dict(zip([*known, b""], weights.tolist(), strict=True))


def toxicity(text: bytes, weights: dict[bytes, float]) -> float:
    """Chance that a text is toxic."""
    total = weights[b""] + sum(weights[term] for term in terms(set(words(text))) & weights.keys())
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def fit(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> dict[bytes, float]:
    """Term weights learnt from labelled documents outside fold ``held_out``."""
    usable = labels.where(F.col("toxic").isin(0, 1) & (in_part("doc_id", folds) != held_out))
    share = min(1.0, EXAMPLES / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def summarise() -> Callable[[bytes], tuple]:
        patterns = [re.compile(f"{line} ".encode()) for line in PATTERNS.strip("\n").splitlines()]
        return lambda text: summary(text, patterns)

    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id")
    texts = map_texts(chosen.withColumn("doc_id", F.struct("doc_id", "toxic")), summarise, "found binary, patterns binary")
    return learn([(bytes(row["found"]), bytes(row["patterns"]), row["toxic"])
                  for row in texts.select("doc_id.*", "found", "patterns").orderBy("doc_id").collect()])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Chance that each text of ``docs(doc_id, text)`` is toxic.

    ``labels(doc_id, toxic)`` gives examples (1 toxic, 0 not). Documents in
    fold ``held_out`` of ``folds`` are scored but never learnt from. Returns
    ``doc_id, held_out, score`` and ``predicted`` (1 from a score of 0.5).
    NULL and empty texts get the score of a text without words. Labels that
    are NULL or lack a document are left out; with examples of one class only,
    or none, every text gets that class's score (none: not toxic). Other
    columns are ignored.
    """
    weights = fit(docs, labels, folds, held_out)
    scored = map_texts(docs, lambda: lambda text: (toxicity(text, weights),), "score double")
    return scored.select("doc_id", F.coalesce(in_part("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """The rows of ``docs`` that ``score_toxicity`` scores below 0.5, with all their columns."""
    weights = fit(docs, labels, folds, held_out)
    return filter_texts(docs, lambda: lambda text: toxicity(text, weights) < 0.5)
