"""Token ids of whole texts from a cache of the ids of their words or shorter runs.

In byte-level BPE a token never continues from a non-space character into a space. So a
text can be cut before every space that follows a non-space character, each distinct
piece encoded once, and the ids joined: the result equals encoding the whole text. Most
words of a corpus repeat, so few pieces ever reach the tokenizer.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterable
from itertools import chain, islice

import numpy as np

#: Distinct words that one Python worker keeps; the cache starts anew beyond it.
CACHED_WORDS = 300_000
_CUT = re.compile(r"(?<=\S)(?= )")


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode`` turns a list of strings into a list of ids, each as such bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._cache: dict[str, bytes | None] = {}

    def batch(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """Ids of each text; a null text counts as empty."""
        texts = iter(texts)
        while group := [text or "" for text in islice(texts, 100)]:
            self._learn(chain.from_iterable(text.split(" ")[1:-1] for text in group))
            yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterable[bytes]:
        for text in texts:
            first, *words = text.split(" ")
            middle = None if first[-1:].isspace() else self._joined(words[:-1])
            if middle is None:
                first, *words = (x[i > 0 :] for i, x in enumerate(_CUT.split(text)))
                middle = self._joined(words[:-1])
            head, tail = self._encode([first, " " + words[-1] if words else ""])
            yield head + middle + tail

    def _joined(self, words: list[str]) -> bytes | None:
        """Ids of the words, each with a space before it; None if one can't be cut off."""
        try:
            return b"".join(map(self._cache.__getitem__, words))
        except KeyError:
            self._learn(words)
            return self._joined(words)
        except TypeError:
            return None

    def _learn(self, words: Iterable[str]) -> None:
        """Cache the ids of new words.

        A word that is empty or ends in white space would join up with the next space, so
        it is marked with None.
        """
        if len(self._cache) > CACHED_WORDS:
            self._cache = {}
        new = [w for w in dict.fromkeys(words) if w not in self._cache]
        whole = [w for w in new if w and not w[-1].isspace()]
        self._cache.update(dict.fromkeys(new))
        self._cache.update(zip(whole, self._encode([" " + w for w in whole]), strict=True))


#: Letters, and all characters whose class the pattern below knows: ASCII, Latin letters and punctuation.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_KNOWN = re.compile(f"[\\0-\\x7f{_LETTERS}\u2010-\u2027]*+")
#: Where byte-level tokenizers cut a text before they encode it, for texts of these characters.
_RUNS = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\\t-\\r 0-9{_LETTERS}]+|[\\t-\\r ]+(?![^\\t-\\r ])|[\\t-\\r ]+")


def known_runs(text: str) -> list[str] | None:
    """The runs that a text is cut into; None if it has other characters than these."""
    return _RUNS.findall(text) if _KNOWN.fullmatch(text) else None


#: Longer runs are not kept.
CACHED_LENGTH = 100


def _written_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters stand for themselves, the other bytes are numbered from 256 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class RunIds(dict):
    """Ids of the runs that a text is cut into, from the tokenizer's model alone.

    That skips the alignment with the text, which takes most of the time for short strings.
    """

    def __init__(self, model):
        super().__init__()
        self._model, self._written = model, _written_bytes()

    def __missing__(self, run: str) -> bytes:
        ids = [token.id for token in self._model.tokenize("".join(map(self._written.__getitem__, run.encode())))]
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(run) <= CACHED_LENGTH:
            if len(self) > CACHED_WORDS:
                self.clear()
            self[run] = found
        return found


class LibraryIds:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, by runs where their characters allow it."""

    def __init__(self, tokenizer, encode: Callable[[list[str]], list[bytes]]):
        self._runs, self._words = RunIds(tokenizer.model), WordIds(encode)

    def batch(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        """Ids of each text; a null text counts as empty."""
        for text in texts:
            runs = known_runs(text or "")
            if runs is not None:
                yield b"".join(map(self._runs.__getitem__, runs))
            else:
                yield from self._words.batch([text])


_LOADED: dict[str, LibraryIds] = {}


def library_ids(path: str) -> LibraryIds:
    """Encoder for a tokenizer file of the ``tokenizers`` library, once for each Python worker.

    Special tokens are neither added nor recognised in a text.
    """
    if path not in _LOADED:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True

        def encode(texts: list[str]) -> list[bytes]:
            ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            joined = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = np.cumsum([4 * len(x) for x in ids]).tolist()
            return [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]

        _LOADED[path] = LibraryIds(tokenizer, encode)
    return _LOADED[path]
