"""Synthetic documents for the tests."""

import random
import re
import string

import pyarrow as pa

from rowferry.llm.quality_signals import STOP_WORDS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  leading and trailing  \n",
    "no break space \x1c \x85 nul\x00byte",
    "ÉCOLE École école ΟΔΟΣ İstanbul ß é",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "a" * 30_000,
    "same line\nsame line\n\n \n \nsame line\r\n",
]


def generate_prose(seed, n_words):
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    words = []
    for i in range(n_words):
        if rng.random() < 0.3:
            word = rng.choice(STOP_WORDS[:20])
        else:
            word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        words.append(word + (".\n" if i % 23 == 22 else ". " if i % 9 == 8 else " "))
    return "".join(words).strip()


def documents(spark, texts, partitions=3):
    """Create a DataFrame from a list of texts (IDs start at 0), an ID-to-text dict or (ID, text) pairs."""
    if isinstance(texts, dict):
        texts = list(texts.items())
    pairs = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(partitions)


def split_words(text, lower=False):
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    translation_table = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(translation_table))


def get_shingles(text, shingle_size):
    """Return the set of word shingles in a text."""
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
        if words
    }


def index_by_doc_id(df):
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}
