"""Made-up documents for the corpus operators: copies, near copies, shared lines and passages, and odd rows."""

from __future__ import annotations

import os
import random

import pytest

# Python workers import the package from here too.
os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])

KIND = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp string, digest int, rank string, n int, doc string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts: list[str | None] = [prose(rng.randint(5, 250)) for _ in range(40)]
    long, passage = prose(400), prose(90)
    texts += [long] * 3 + [long.replace(words[k], words[k + 1], 1) for k in range(8)]
    texts += [f"{prose(20)}\n{passage}\n{prose(30)}" for _ in range(4)]
    texts += [f"{prose(8)}\n Shared LINE here \t\n\n{prose(8)}\r\nonce" for _ in range(12)]
    texts += ["shared line here", "x " * 700, "\n".join(["again and again"] * 30), "aB c\x1cd e",
              "  two  spaces \n \n b\t\t", "<|endoftext|> as text", "", "", " \n\t", None, None, "Ünï ÇÖDÉ"]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


def as_table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, (None, "en", "de")[i % 3], (None, "a", "a")[i % 3], len(t or ""), "x", 1, "y", 2, "z") for i, t in enumerate(texts)], KIND)


@pytest.fixture(scope="session")
def docs(spark, texts):
    return as_table(spark, texts).repartition(3).persist()


@pytest.fixture(scope="session")
def nothing(spark):
    return as_table(spark, ["x"]).where("false")
