import random

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with NULLs, blanks, repeats, a very long text and columns with clashing names."""
    rng = random.Random(3)
    words = ["stone", "Cross", "by", "the", "road,", "près", "du", "chêne.", "1890", "x"]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts = [None, "", "   \n ", "one", *prose, prose[0], prose[0], " ".join(rng.choices(words, k=30_000))]
    rows = [(i, text, None if i % 9 == 0 else "hot" if i % 3 else f"s{i}", i, "kept", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int, block string, count int")
