"""Symbols of repeated passages: equal windows are filed alike whatever surrounds them. All texts are made up here."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskstream.llm import repeats
from riskstream.llm.wordarrays import find_words


def read(texts):
    return find_words(pa.array(texts), repeats._LETTERS)


@pytest.mark.parametrize("letters", [2, 3, 5, 40, 5000])
def test_equal_windows_have_equal_names(letters):
    """Few letters make many runs, and runs of pairs; passages are put into different surroundings."""
    rng = random.Random(letters)
    passages = [rng.choices(range(letters), k=rng.randrange(13, 40)) for _ in range(40)]
    passages += [[1] * 30, [0, 1] * 20, [0, 1, 1] * 12]
    texts = []
    for _ in range(400):
        said = []
        for _ in range(rng.randrange(1, 5)):
            said += rng.choices(range(letters), k=rng.randrange(6)) + rng.choice(passages)
        texts.append(" ".join(map(str, said)))
    words = read(texts)
    start, name, place = repeats.file_windows(words)
    split = [w for text in texts for w in text.split()]
    filed, repeated = {}, 0
    for s, n, p in zip(start.tolist(), name.tolist(), place.tolist(), strict=True):
        window = tuple(split[s:s + repeats.WINDOW])
        repeated += window in filed
        assert filed.setdefault(window, (n, p - s if p >= 0 else -1)) == (n, p - s if p >= 0 else -1)
    assert repeated > 1000


def test_every_window_without_runs_has_a_symbol():
    rng = random.Random(1)
    words = read([" ".join(map(str, rng.sample(range(10**6), 20_000)))])
    _, name, place = repeats.file_windows(words)
    assert (place >= 0).all()
    assert len(np.unique(name)) < len(name) / 2  # neighbouring windows share theirs


def test_a_round_shortens_and_keeps_what_symbols_stand_for():
    names = np.array([4, 4, 4, 7, 7, 2, 6, 3, 5], np.uint64)  # odd names are right ones
    symbols = repeats.compress(names, 0)
    assert symbols.start.tolist() == [0, 5, 6, 8] and symbols.single.tolist() == [False, True, True, True]
    again = repeats.compress(np.array([9, 4, 4, 7, 7, 1], np.uint64), 0)
    assert again.start.tolist() == [0, 1, 5] and len(set(again.name.tolist())) == 3
