"""Token ids of whole text columns, encoding each distinct word of a batch once."""

import os
from functools import cache
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORDS_AT_ONCE = 1 << 17
_WORDS_A_CALL = 200
# Distinct words whose ids a worker remembers from batch to batch; beyond them it starts anew.
_MOST_KNOWN = 1 << 19


class WordTokenizer:
    """A lower-casing tokenizer that splits letters from punctuation and never joins across white space.

    Texts repeat their words, so encoding each distinct word once and copying its ids
    gives what encoding the whole text gives, many times faster.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._batch = tokenizer.encode_batch_fast
        vocabulary = tokenizer.get_vocab()
        self._forget()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self._batch(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new distinct words.

        Words of letters alone are encoded many to a call. Each word has at least one id that
        closes a word. Where a call has one for each of its words, these tell them apart again;
        its words are encoded one by one otherwise, as are all with other characters.
        """
        letters, others = [], []
        for word in words:
            (letters if normalize("NFC", word).lower().isalpha() else others).append(word)
        calls = [letters[k : k + _WORDS_A_CALL] for k in range(0, len(letters), _WORDS_A_CALL)]
        order, ids, lengths = [], [], []
        for call, found in zip(calls, self._encode([" ".join(call) for call in calls]), strict=True):
            found = np.array(found, np.uint32)
            closing = np.flatnonzero(self._last[found])
            if len(closing) == len(call):
                order += call
                ids.append(found)
                lengths.append(np.diff(closing, prepend=-1))
            else:
                others += call
        rest = self._encode(others)
        order, ids = order + others, np.concatenate([*ids, np.fromiter(chain.from_iterable(rest), np.uint32)])
        lengths = np.concatenate([np.zeros(0, np.int64), *lengths, np.array([len(x) for x in rest], np.int64)])
        self._begins = np.concatenate((self._begins, len(self._ids) + lengths.cumsum() - lengths))
        self._lengths = np.concatenate((self._lengths, lengths))
        self._ids = np.concatenate((self._ids, ids))
        self._known.update(zip(order, range(len(self._known), len(self._known) + len(words)), strict=True))

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._begins, self._lengths = np.zeros((2, 0), np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand among the known ones."""
        words = words.to_numpy(zero_copy_only=False)
        if len(self._known) + len(words) > _MOST_KNOWN:
            self._forget()
        self._learn([w for w in words if w not in self._known])
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def ids(self, texts: pa.Array):
        """Yield the token ids of each text as an unsigned 32-bit array; null is an empty text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = words.flatten().dictionary_encode()
        # Stops and commas after a letter are encoded apart from the word, which halves the distinct words.
        whole = pc.ascii_lower(coded.dictionary)
        stem = pc.ascii_rtrim(whole, ".,")
        stem = pc.if_else(pc.match_substring_regex(stem, "[a-z]$"), stem, whole)
        cut = pc.binary_length(stem).to_numpy()
        tail = np.array([w[len(w) - n :] if n else "" for w, n in zip(whole.to_numpy(zero_copy_only=False), pc.binary_length(whole).to_numpy() - cut, strict=True)], object)
        parts = pa.concat_arrays([stem, pa.array(tail, pa.large_string())]).dictionary_encode()
        pairs = self._places(parts.dictionary)[parts.indices.to_numpy()].reshape(2, -1).T
        begins, lengths = self._begins, self._lengths
        word = coded.indices.to_numpy()
        first = words.offsets.to_numpy() - words.offsets[0].as_py()
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(first, first[low] + _WORDS_AT_ONCE, "right")) - 1)
            part = pairs[word[first[low] : first[high]]].ravel()
            ends = np.append(0, lengths[part].cumsum())
            all_ids = self._ids[np.repeat(begins[part] - ends[:-1], lengths[part]) + np.arange(ends[-1])]
            for k in range(low, high):
                yield all_ids[ends[2 * (first[k] - first[low])] : ends[2 * (first[k + 1] - first[low])]]
            low = high


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept by a Python worker from task to task."""
    return WordTokenizer(path)
