"""Token ids of whole texts by the tokenizers library, with each distinct word encoded once."""

from __future__ import annotations

import codecs
import json
import os
import re
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Unicode white space, as a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: White space with the word after it. A byte-level pre-tokenizer never joins across these.
WORD = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

#: A space that more white space or the text's end follows. Texts without one divide at each space.
LOOSE = re.compile(f" (?:[{WHITE}]|\\Z)")

#: The pieces that a byte-level pre-tokenizer makes of a Latin text: letters, numbers, signs, white space.
PIECE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_²³¹¼½¾]+| ?[\d²³¹¼½¾]+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"
)

#: Words of Latin characters, whose classes are the same in every version of Unicode.
LATIN = re.compile(r"[\n -~\xa1-\u024f]+")

#: Characters of known words after which the encoder starts anew.
KNOWN_CHARS = 12_000_000

#: The character that stands for each byte in a byte-level vocabulary: visible ones of Latin-1 for
#: themselves, the others from U+0100 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_later = count(0x100)
BYTE_CHARS = "".join(chr(byte if byte in VISIBLE else next(_later)) for byte in range(0x100))


class WordEncoder:
    """Encodes texts as arrays of token ids.

    With a plain byte-level pre-tokenizer no token spans two words, so a text's ids are those of
    its words in turn, and the library encodes each distinct word once. Any other tokenizer gets
    whole texts. Special strings inside texts are handled as the library does by default.
    """

    def __init__(self, data: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer = Tokenizer.from_buffer(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(data)
        splits, vocabulary = spec.get("pre_tokenizer") or {}, self.tokenizer.get_vocab(with_added_tokens=False)
        self.by_word = (
            splits.get("type") == "ByteLevel"
            and splits.get("use_regex", True)
            and not splits.get("add_prefix_space", True)
            and not spec.get("normalizer")
            and sum(len(token) == 1 for token in vocabulary) >= 256  # every byte has a token
            and not any(
                re.search(f"[{WHITE}]", token["content"]) or token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in spec.get("added_tokens", ())
            )
        )
        special = [re.escape(token["content"]) for token in spec.get("added_tokens", ())]
        self.special = re.compile("|".join(special) or r"(?!)")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_chars = 0
        self.store = np.empty(1 << 16, "<u4")  # the ids of all known words, one word after the other
        self.ends = np.zeros(1 << 16, "i8")  # where the ids of word i end, at i + 1

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _add(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the ids of new words, given one word after the other."""
        start = len(self.known)
        self.known.update(zip(words, range(start, start + len(words)), strict=True))
        self.known_chars += sum(map(len, words))
        first = int(self.ends[start])
        self.ends, self.store = _room(self.ends, len(self.known) + 1), _room(self.store, first + len(ids))
        self.ends[start + 1 : len(self.known) + 1] = first + np.cumsum(sizes)
        self.store[first : first + len(ids)] = ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Latin ones are divided into pieces, and each distinct piece goes to the
        library's model once; the library takes the others whole."""
        special = self.special.search("\0".join(words)) is not None
        latin, others = [], []
        for word in words:
            (latin if LATIN.fullmatch(word) and not (special and self.special.search(word)) else others).append(word)
        self._add_lists(others, [one.ids for one in self.tokenizer.encode_batch(others, add_special_tokens=False)])
        parts = [[word] if word[1:].isalpha() and word[0] == " " else PIECE.findall(word) for word in latin]
        fresh = list(set(chain.from_iterable(parts)).difference(self.known))
        written = codecs.charmap_decode("\0".join(fresh).encode(), "strict", BYTE_CHARS)[0].split(BYTE_CHARS[0])
        tokenize = self.tokenizer.model.tokenize
        self._add_lists(fresh, [[token.id for token in tokenize(one)] for one in written if one])
        several = [(word, found) for word, found in zip(latin, parts, strict=True) if len(found) > 1]
        ids, ends = self._gather(self._known_places([piece for _, found in several for piece in found]))
        bounds = np.cumsum([0, *(len(found) for _, found in several)])
        self._add([word for word, _ in several], ids, np.diff(ends[bounds]))

    def _add_lists(self, words: list[str], ids: list[list[int]]) -> None:
        self._add(words, np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(map(len, ids), "i8", len(ids)))

    def _known_places(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, words), "i8", len(words))

    def _places(self, words: list[str]) -> np.ndarray:
        """The number of each word among the known ones."""
        places = np.fromiter(map(self.known.get, words, repeat(-1)), "i8", len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            fresh = [words[at] for at in missing.tolist()]
            self._learn(list(dict.fromkeys(fresh)))
            places[missing] = self._known_places(fresh)
        return places

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text."""
        if not self.by_word:
            return self._library(texts)
        if self.known_chars > KNOWN_CHARS:
            self._forget()
        found: list[np.ndarray] = [np.empty(0, "<u4")] * len(texts)
        plain = []
        for at, text in enumerate(texts):
            if LOOSE.search(text):
                found[at] = self._gather(self._places(WORD.findall(text)))[0]
            elif text:
                plain.append(at)
        if plain:
            split = pc.split_pattern(pa.array([texts[at] for at in plain], pa.large_string()), " ")
            words = pc.dictionary_encode(split.flatten())
            spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), words.dictionary, pa.scalar(" ", pa.large_string()))
            places = self._places(spaced.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
            starts = split.offsets.to_numpy()
            places[starts[:-1]] = self._places([texts[at].split(" ", 1)[0] for at in plain])
            ids, ends = self._gather(places)
            for at, first, last in zip(plain, ends[starts[:-1]], ends[starts[1:]], strict=True):
                found[at] = ids[first:last]
        return found

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words in turn, and where each word's ids start, with the end of all."""
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.store[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _room(held: np.ndarray, size: int) -> np.ndarray:
    """``held``, or a copy of at least twice its length when it has no room for ``size`` entries."""
    if size <= len(held):
        return held
    grown = np.empty(max(size, 2 * len(held)), held.dtype)
    grown[: len(held)] = held
    return grown
