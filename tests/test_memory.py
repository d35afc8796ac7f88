"""What a task holds at once stays small however large the tables are. All rows are made up."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rinkflow.functions.vectors import HashingEncoder, embed


def test_texts_are_encoded_a_slice_at_a_time(spark):
    class Counting:
        def encode(self, texts):
            return pd.Series([[float(len(texts))]] * len(texts))

    texts = spark.range(0, 2500, 1, 1).select(F.col("id").cast("string").alias("text"))
    rows = embed(texts, "text", encoder_factory=Counting).select(F.col("vector")[0].alias("n")).collect()
    assert len(rows) == 2500 and max(r["n"] for r in rows) <= 1000


def test_the_encoder_remembers_a_bounded_number_of_words():
    encoder = HashingEncoder()
    for i in range(150_000):
        encoder._slot(f"word{i}")
    assert len(encoder._cache) <= 100_001
    assert encoder._slot("word0") == HashingEncoder()._slot("word0")
