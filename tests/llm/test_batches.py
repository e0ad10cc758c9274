from collections import Counter

import numpy as np
import pyarrow as pa

from tillhouse.llm import batches


def test_full_cache_admits_words_from_new_source_and_stays_bounded(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 3000)
    cache_misses = Counter()

    def encode_as_bytes(words):
        cache_misses.update(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), batches.ID_LISTS)

    cache = batches.WordTokenCache(encode_as_bytes)
    for source in "abcdef":
        frequent_words = [f" {source}{n}" for n in range(60)]
        for batch_index in range(40):
            text = "".join(
                frequent_words + [f" rare{source}{batch_index}x{n}" for n in range(10)]
            )
            ids = cache.ids_of(
                pa.array([text, ""]), lambda data: np.flatnonzero(data == ord(" "))
            )
            assert ids.to_pylist() == [list(text.encode()), []]
            assert cache._words.nbytes <= 3000
        assert max(cache_misses[word.encode()] for word in frequent_words) <= 2
