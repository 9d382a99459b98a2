"""Small documents with odd rows, all made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra string, host string, size long"
WORDS = {"en": "the of and with this that from water stone river light house garden window".split(),
         "fr": "le la des avec cette dans pour eau pierre riviere lumiere maison jardin fenetre".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "ly", "er"]) + ("." if draw.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty values, ties, repeated rows, a very long text and extra columns."""
    texts = [prose(i, 60, "fr" if i % 3 == 0 else "en") for i in range(40)]
    rows = [(i, t, "fr" if i % 3 == 0 else "en", f"s{i % 3}", len(t), None, "h", 1) for i, t in enumerate(texts)]
    rows += [rows[1], (100, texts[2], "en", None, None, None, None, None), (101, None, None, None, None, None, None, None),
             (102, "", "en", "s1", 0, "", "", 0), (None, prose(77, 50), "en", "s1", 1, "", "", 0), (103, "!!! ... ###", None, "s1", 1, "", "", 0),
             (104, prose(88, 40_000), "en", "s2", 1, "", "", 0), (5, prose(99, 50), "en", "s2", 1, "", "", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)
