"""Small documents that the tests build, odd ones included; all text is made up."""

import random

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, n_words: int) -> str:
    """Sentences of invented words, different for each seed."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("bdfglmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n_words)]
    return " ".join(w.capitalize() if k % 12 == 0 else w + "." * (k % 12 == 11) for k, w in enumerate(words))


def document_rows() -> list[tuple]:
    base = [prose(k, 120) for k in range(12)]
    passage = prose(99, 60)
    texts = base + [
        base[3],  # an exact copy
        base[4].replace(base[4].split()[5], "changed", 1),  # a near copy
        f"{prose(50, 80)}\n{passage}\n{prose(51, 80)}",
        f"{prose(52, 30)}\n{passage}\n{prose(53, 90)}",
        None,
        "",
        "12 34 !!",
        "È già Ünï ß 漢字 🙂",
        "word",
        prose(60, 30_000),
    ]
    rows = [(k, t, "xx", None if k % 3 else "src", None if t is None else len(t)) for k, t in enumerate(texts)]
    return rows + [rows[0], (None, prose(70, 60), None, None, None)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(document_rows(), DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer():
    from tablescrub.llm.tokens import tokenizer_definition

    return tokenizer_definition()
