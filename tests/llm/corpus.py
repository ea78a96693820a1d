"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ka lo mi re tun sé ßa vor el ion 語 pri st ou".split()


def generate_text(seed, num_words):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in `text`."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def make_dataframe(spark, rows, schema="doc_id long, text string"):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "one"),
    (-5, "🙂 nul\x00 no break line sep next\x85line file\x1csep"),
    (None, generate_text("no id", 80)),
    (-6, generate_text("twice", 80)),
    (-6, generate_text("twice", 80)),
    (-6, generate_text("same id", 80)),
    (-7, generate_text("very long", 60_000)),
]
