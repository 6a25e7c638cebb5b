"""Made-up corpora of small, odd documents."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def corpus() -> dict[int, str | None]:
    """Invented word salad with copies, near copies, shared passages, nulls and odd white space."""
    rng = random.Random(5)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = {i: text(rng.randint(5, 120)) for i in range(60)}
    passage = text(40)
    for i in range(60, 80):  # a passage within other text
        docs[i] = f"{text(20)} {passage}\n{text(20)}"
    for i in range(80, 110):  # near copies: some words of one document replaced
        copy = docs[3].split()
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        docs[i] = " ".join(copy)
    docs |= {i: docs[7] for i in range(110, 120)}
    docs |= {120: None, 121: "", 122: " \n\t ", 123: "one", 124: "ONE", 125: "one two three", 126: "the " * 300,
             127: text(30_000), 128: "a b  c\x1cd", 129: docs[9].upper() + "  \n ", 131: "end <|endoftext|> of<|endoftext|>text <|startoftext|>"}
    return docs


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with columns whose names an operator might use itself, and a row without an id."""
    rows = [(i, t, "x", 1, None) for i, t in corpus.items()] + [(None, "no id", "x", 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, keys string, n long, component string").repartition(5)
