"""Small tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber brook cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean plain quarry ridge shore tundra".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """One document per text, dealt over several partitions, with columns whose names clash with results."""
    rows = [(first + k, t, "en", "made-up", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


ODD = [None, "", "   \t\n", "a", "a", " a ", "A", "éß \U0001f600", "x" * 50_000, "one two", "one  two", "one two three four"]
