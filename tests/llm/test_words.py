import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import plain_words, spaced_words
from tillstream.llm.batches import byte_slices
from tillstream.llm.words import PUNCTUATION_TRANSLATION, WHITESPACE_TRANSLATION, Words

TEXTS = st.lists(st.text("aaaaaaBÉ中\x00 \n.-", max_size=40), min_size=2, max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_matches_regex_reference_and_hashes_uniquely_identify_words(texts):
    for translation, reference_split in (PUNCTUATION_TRANSLATION, plain_words), (
        WHITESPACE_TRANSLATION,
        spaced_words,
    ):
        words = Words.split(pa.array(texts)[1:], translation)
        expected = [
            word.encode() for text in texts[1:] for word in reference_split(text)
        ]
        assert words.spellings().to_pylist() == expected
        assert words.counts.tolist() == [
            len(reference_split(text)) for text in texts[1:]
        ]
        hashes = words.hashes().tolist()
        assert (
            len(set(hashes))
            == len(set(expected))
            == len(set(zip(hashes, expected, strict=True)))
        )


def test_shingles_respect_document_boundaries_and_word_order():
    words = Words.split(
        pa.array(["a b c d", "", "b c d", "d c b", "a b", "a, B"]),
        PUNCTUATION_TRANSLATION,
    )
    (_, suffix_hash, full_hash, reversed_hash, short_hash, normalized_hash), offsets = (
        words.shingles(3)
    )
    assert offsets.tolist() == [0, 2, 2, 3, 4, 5, 6]
    assert suffix_hash == full_hash != reversed_hash and short_hash == normalized_hash


def test_batches_are_split_by_byte_size_and_oversized_text_gets_its_own_batch():
    texts = pa.array(["ab", "éé", "", "x" * 50, "a", "b"])
    assert [(batch.start, batch.stop) for batch in byte_slices(texts, 6)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
