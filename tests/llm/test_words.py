import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from focuslake.llm.steps import MAX_CHUNK_BYTES, iter_chunks
from focuslake.llm.words import Sequences, hash_words
from tests.llm.corpus import words_of

TEXTS = st.lists(st.none() | st.text("aaab é\x00\n", max_size=40), max_size=6)


def assert_one_to_one(hashed: Sequences, unhashed: list[list]):
    assert hashed.lengths().tolist() == [len(items) for items in unhashed]
    pairs = set(
        zip(hashed.values.tolist(), (item for items in unhashed for item in items))
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({item for _, item in pairs})
    )


@given(TEXTS)
def test_word_hashes_match_iff_words_match(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_one_to_one(hash_words(sliced), [words_of(text) for text in texts])


@given(TEXTS, st.integers(1, 4), st.booleans())
def test_ngrams_do_not_cross_text_boundaries(texts, width, keep_short):
    expected = []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        expected.append(ngrams or [tuple(words)] * bool(words and keep_short))
    hashed = hash_words(pa.array(texts, pa.string())).ngrams(width, keep_short)
    assert_one_to_one(hashed, expected)
    assert hashed.distinct().lengths().tolist() == [
        len(set(ngrams)) for ngrams in expected
    ]


def test_fingerprints_depend_on_words_and_order_only():
    texts = pa.array(["a b", " a\n b ", "b a", "a b b", ""])
    original, spaced, swapped, longer, empty = (
        hash_words(texts).fingerprints().to_pylist()
    )
    assert (
        original == spaced and len({original, swapped, longer}) == 3 and empty is None
    )


def test_chunks_respect_size_limit_and_preserve_all_texts():
    texts = ["x" * 3000] * 1000 + ["y" * 2 * MAX_CHUNK_BYTES] + ["z"] * 10
    chunks = list(iter_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= MAX_CHUNK_BYTES or len(chunk) == 1 for chunk in chunks)
