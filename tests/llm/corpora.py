"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, sample_dir

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    row added block _block _place count position queue rank shard slot key size tokens leaf turn epoch budget id
    node root class_id digest buckets hash score lang_pred found hits host verdict n_tokens held_out vector cell a.b
    part copies messages long_id digit key_0 fingerprint component_id weight
""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_sample_table(name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(Path(sample_dir(scale), f"{name}.parquet")).to_pylist()


def random_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random alphabetic words."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "bcdfghjklv")
    return " ".join(
        f"o{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


# Texts that match none of the languages in the sample corpus.
FOREIGN_TEXTS = [
    "Вчера вечером мы долго гуляли по старому городу и говорили о погоде.",
    "昨天晚上我们在老城里散步了很久，还聊了天气和明天的计划。",
    "مشينا مساء أمس طويلا في المدينة القديمة وتحدثنا عن الطقس.",
    "Eilen illalla kävelimme pitkään vanhassa kaupungissa ja puhuimme säästä sekä huomisen suunnitelmista.",
    "Ieri sera abbiamo passeggiato a lungo nella città vecchia e abbiamo parlato del tempo e dei progetti per domani.",
    "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz    ", k=300)),
]
