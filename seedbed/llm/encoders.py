"""Token ids of whole texts, with a cache of words.

A tokenizer that drops white space encodes each word by itself. The words of a
corpus repeat, so each worker encodes a word once and then joins stored ids. The
ids equal those of the tokenizers library on the whole text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Half of them are words met lately. When that half is full it replaces the other one, from which words come back as they are met again.
CACHED_WORDS = 700_000
PUNCTUATION = b".,;:!?"


def _letters(word: str) -> bool:
    """Whether the word stays one run of letters when it is composed and lower-cased."""
    return unicodedata.normalize("NFC", word).lower().isalpha()


def spelled_out(values: list[bytes], order: np.ndarray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """values[order[0]], values[order[1]], ... in one array, and where each begins there, with the end."""
    flat = np.frombuffer(b"".join(values), dtype)
    lengths = np.fromiter(map(len, values), np.int64, len(values)) // flat.itemsize
    starts = np.cumsum(lengths) - lengths
    counts = lengths[order]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return flat[np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], counts)], ends


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids; no begin, end or added special tokens."""

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            settings = json.load(f)
        suffix = settings["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{path}: white space is part of this tokenizer's tokens, so words can't be encoded alone")
        self.tokenizer = Tokenizer.from_file(path)
        self.added = {token["content"].lower() for token in settings.get("added_tokens", [])}
        self.cached_words = cached_words
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}
        self.ends = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins there; a null or empty text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = split.flatten().dictionary_encode()
        added = self._with_added(coded.dictionary)
        if pc.any(added).as_py():
            raw = pc.ascii_split_whitespace(texts).flatten()
            coded = pc.if_else(added.take(coded.indices), raw, split.flatten()).dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_pylist()
        missing = [w for w in words if w not in self.known]
        if len(self.known) + len(missing) > self.cached_words // 2:
            self.earlier, self.known, missing = self.known, {}, words
        self.known.update((w, self.earlier[w]) for w in missing if w in self.earlier)
        fresh = [w for w in missing if w not in self.earlier]
        self._learn(fresh)
        data = [self.known[w] for w in words]
        ids, ends = spelled_out(data, coded.indices.to_numpy(zero_copy_only=False), "<u4")
        return ids, ends[split.offsets.to_numpy() - split.offsets[0].as_py()]

    def _with_added(self, words: pa.Array) -> pa.Array:
        """Which lower-cased words hold the string of an added token. The tokenizer finds those by their exact case."""
        found = pa.array(np.zeros(len(words), bool))
        for token in self.added:
            found = pc.or_(found, pc.match_substring(words, token))
        return found

    def _learn(self, fresh: list[bytes]) -> None:
        plain, tailed, other = [], [], []
        for word in fresh:
            base = word.rstrip(PUNCTUATION)
            if base and _letters(base.decode()):
                (plain if base == word else tailed).append(word)
            else:
                other.append(word)
        bases = {w.rstrip(PUNCTUATION) for w in tailed} - self.known.keys()
        self._learn_letters(list(bases.union(plain)))
        tails = {w[len(w.rstrip(PUNCTUATION)):] for w in tailed} - self.known.keys()
        self._learn_each([*tails.difference(other), *other])
        for word in tailed:
            base = word.rstrip(PUNCTUATION)
            self.known[word] = self.known[base] + self.known[word[len(base):]]

    def _learn_letters(self, words: list[bytes], together: int = 50) -> None:
        """Encode runs of letters many at a time; each ends with a token that closes a word."""
        groups = [words[i:i + together] for i in range(0, len(words), together)]
        for start in range(0, len(groups), 200):
            part = groups[start:start + 200]
            encoded = self.tokenizer.encode_batch_fast([b"\n".join(g).decode() for g in part], add_special_tokens=False)
            for group, encoding in zip(part, encoded):
                ids = np.array(encoding.ids, "<u4")
                ends = np.flatnonzero(self.ends[ids]) + 1
                if len(ends) != len(group):
                    self._learn_each(group)
                    continue
                data, begin = ids.tobytes(), 0
                for word, end in zip(group, (ends * 4).tolist()):
                    self.known[word] = data[begin:end]
                    begin = end

    def _learn_each(self, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, encoded))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
