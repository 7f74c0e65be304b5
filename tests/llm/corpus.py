"""Synthetic documents and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from xxhash import xxh64_intdigest

from cabcordon.session import create_small_df

LONG_TEXT = " ".join(
    f"word{number % 977} and{'.' if number % 9 else ''}" for number in range(60_000)
)

# Covers nulls in every column; blank, very long and whitespace-free texts; ties; duplicate ids; and duplicate rows.
EDGE_CASE_ROWS = [
    (5, None, "a"),
    (4, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (-7, "One two  THREE, four.", "b"),
    (8, "Onetwo THREE,four.   ", "b"),
    (9, "Onetwo THREE,four.\n\n\n", "B"),
    (None, "without an id", "a"),
    (None, "without an id", "a"),
    (10, "said twice", "b"),
    (10, "said twice", "b"),
    (10, "the same id, another text", None),
    (11, "Éá İß ΟΔΟΣ 漢字かな 🙂 \x00 no break em\x1c it's J̌ <|endoftext|>", "é"),
    (2**62, LONG_TEXT, "a"),
    (12, "ab" * 20_000, "b"),
]

# Column names that the operators use internally.
CLASHING_NAMES = """locator digest key count draw bucket record span mask size pattern mix_pattern mix_shares row col
    fingerprint kept root serial _metadata""".split()


def documents(spark, rows=EDGE_CASE_ROWS):
    return create_small_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)


def texts(spark, values):
    return documents(spark, [(doc_id, text, "a") for doc_id, text in enumerate(values)])


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in CLASHING_NAMES), "array(1) AS `a.b`"
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_multiset(df):
    return Counter(map(repr, df.collect()))


def generate_prose(rng, num_words):
    """Generate sentences of random pseudowords mixed with English stop words."""
    syllables = "ba co di fu ga he ji ko lu me na po ri sa tu ve".split()

    def generate_word():
        pseudoword = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.3
            else pseudoword + "." * (rng.random() < 0.12)
        )

    return " ".join(generate_word() for _ in range(num_words))


def make_rng(seed=0):
    return random.Random(seed)


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def remove_whitespace(text):
    return "".join(split_words(text))


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = (
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def brute_force_components(fingerprints, max_distance=2):
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    roots = {}
    for start in range(len(fingerprints)):
        stack = [] if start in roots else [start]
        while stack:
            current = fingerprints[stack.pop()]
            unvisited = (i for i in range(len(fingerprints)) if i not in roots)
            neighbours = [
                i
                for i in unvisited
                if (current ^ fingerprints[i]).bit_count() <= max_distance
            ]
            roots.update(dict.fromkeys(neighbours, start))
            stack += neighbours
    return [roots[i] for i in range(len(fingerprints))]
