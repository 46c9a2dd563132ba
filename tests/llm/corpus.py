"""Small synthetic corpora for tests."""

import random
import re
import string

from focuslake.llm.steps import create_local_dataframe
from tests.support import to_records

ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "12345 !?",
    "x",
    "ÀÉ ñ 漢字 🙂",
    "a\x00b",
    "w" * 100_000,
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "aa": ["ka", "ki", "ku", "ta", "ti", "mo"],
    "bb": ["schl", "ung", "ört", "ein", "zw"],
    "cc": ["да", "не", "ро", "ми", "ст"],
}


def words_of(text) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def generate_words(seed, length: int, language: str = "aa") -> list[str]:
    """Generate words in a synthetic language. Different seeds share no long n-grams."""
    rng = random.Random(f"{seed}{language}")
    return ["".join(rng.choices(_SYLLABLES[language], k=4)) for _ in range(length)]


def replace_words(words: list[str], *positions: int, mark: str = "edit") -> list[str]:
    return [
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(words)
    ]


def make_documents(spark, texts, extra_columns: str = ""):
    """Build a DataFrame from texts, word lists or (id, text) pairs, plus any extra string columns."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    extra_names = extra_columns.split()
    rows = [
        (doc_id, " ".join(t) if isinstance(t, list) else t, *extra_names)
        for doc_id, t in pairs
    ]
    ddl = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_names)]
    )
    return create_local_dataframe(spark, rows, ddl)


def index_by_id(df, key: str = "doc_id") -> dict:
    records = to_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row.pop(key): row for row in records}


def brute_force_components(ids, is_linked) -> dict:
    """Return each node's degree and connected component (smallest reachable id), testing all pairs."""
    adjacency = {
        node: [other for other in ids if other != node and is_linked(node, other)]
        for node in ids
    }
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: {"n_links": len(adjacency[node]), "component_id": component_ids[node]}
        for node in ids
    }
