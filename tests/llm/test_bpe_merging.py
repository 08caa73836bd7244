"""Merging of byte pairs against the textbook loop, on a made-up vocabulary."""

from __future__ import annotations

import json
import random

from jobtide.llm.bpe import SHORT, Tokenizer, byte_letters


def _merge_one_by_one(word: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    parts = list(word)
    while True:
        found = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        if not found:
            return parts
        at = min(found)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def test_short_and_long_words_merge_like_one_pair_at_a_time():
    rng = random.Random(3)
    pieces, merges = ["a", "b", "c"], []
    while len(merges) < 60:
        pair = rng.choice(pieces), rng.choice(pieces)
        if "".join(pair) not in pieces and len("".join(pair)) < 9:
            merges.append(pair)
            pieces.append("".join(pair))
    vocabulary = {token: i for i, token in enumerate([*byte_letters(), *pieces[3:]])}
    tokenizer = Tokenizer(json.dumps({"added_tokens": [], "model": {"vocab": vocabulary, "merges": [" ".join(m) for m in merges]}}))
    words = ["".join(rng.choice("abcd") for _ in range(length)) for length in range(1, 2 * SHORT + 8) for _ in range(6)]
    expected = [[vocabulary[part] for part in _merge_one_by_one(word, {m: i for i, m in enumerate(merges)})] for word in words]
    assert list(tokenizer.encode_batch(words)) == expected
    assert list(tokenizer.count_batch(words)) == [len(ids) for ids in expected]
    # Counting remembers one number for each chunk and pre-token, not their ids.
    fresh = Tokenizer(json.dumps({"added_tokens": [], "model": {"vocab": vocabulary, "merges": [" ".join(m) for m in merges]}}))
    assert list(fresh.count_batch(["ab, ab,, abc"])) == [len(next(tokenizer.encode_batch(["ab, ab,, abc"])))]
    assert not fresh.known and fresh.sizes
