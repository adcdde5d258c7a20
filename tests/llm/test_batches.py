import random
from itertools import pairwise

import pyarrow as pa

from kerbflow.llm import batches
from tests.llm.support import words


def test_split_words_preserves_text_boundaries_in_sliced_array():
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé \n", k=rng.randrange(6))) for _ in range(300)]
    word_array, offsets = batches.split_words(pa.array(texts).slice(7))
    decoded_words = [word.decode() for word in word_array.to_pylist()]
    assert [decoded_words[start:end] for start, end in pairwise(offsets)] == list(
        map(words, texts[7:])
    )


def test_slice_batches_by_key_bounds_size_without_splitting_groups():
    rng = random.Random(1)
    table = pa.table(
        {"key": sorted(rng.choices(range(60), k=500)), "text": ["six by"] * 500}
    )
    sliced_batches = list(
        batches.slice_batches_by_key(table.to_batches(37), "key", size=200)
    )
    assert pa.Table.from_batches(sliced_batches) == table
    assert all(
        batch["key"][-1] != next_batch["key"][0]
        for batch, next_batch in pairwise(sliced_batches)
    )
    assert max(map(len, sliced_batches)) < 60


def test_cached_encoder_reencodes_word_only_after_eviction():
    calls = []

    def encode_words(distinct_words):
        calls.append(distinct_words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in calls[-1]], pa.list_(pa.int32())
        )

    encoder = batches.CachedWordEncoder(
        lambda data: data == ord(" "), encode_words, memory=2
    )
    for texts in (["a b b", "", "a"], ["a c"], ["a"]):
        assert encoder(pa.array(texts)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
    assert calls == [["a", " b"], [" c"], ["a"]]
