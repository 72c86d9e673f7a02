"""Token ids of whole texts, with a cache of the words seen before.

Byte-level BPE first cuts a text into pre-tokens and merges bytes inside each of
them only. A single space between two visible characters always begins a
pre-token, so the pieces between such spaces can be encoded on their own, once,
and the text's ids are their concatenation. Texts with other white space runs
are encoded whole. Either way the ids are those of the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from itertools import islice

import numpy as np

# Pieces kept per Python worker, some 200 bytes each.
CACHED_PIECES = 2_000_000

_RUN = re.compile(r"\s\s")
_JOINED = 2_000

_ENCODERS: dict[tuple[str, bool], TextEncoder] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts into ids held as little-endian unsigned 32-bit integers.

    A special token that is spelled out in a text gets its own id, as the tokenizer
    has it; ``plain`` reads it as ordinary characters.
    """

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._opens = np.array([(self._tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.n_ids = size
        self.cached_pieces = cached_pieces
        self._pieces: dict[str, bytes] = {}
        self._firsts: dict[str, bytes] = {}

    @classmethod
    def shared(cls, path: str, cached_pieces: int = CACHED_PIECES, plain: bool = False) -> TextEncoder:
        """One encoder per Python process, so that its cache outlives a task."""
        if (path, plain) not in _ENCODERS:
            _ENCODERS[path, plain] = cls(path, plain=plain)
        encoder = _ENCODERS[path, plain]
        encoder.cached_pieces = cached_pieces
        return encoder

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, firsts: list[str], lists: list[list[str]]) -> None:
        if len(self._pieces) > self.cached_pieces:
            # Frequent pieces are met early, so the first half is worth more than the last.
            self._pieces = dict(islice(self._pieces.items(), self.cached_pieces // 2))
            self._firsts.clear()
        fresh = [x for x in set(firsts) if x not in self._firsts]
        self._firsts.update(zip(fresh, self._whole(fresh)))
        seen: set[str] = set()
        seen.update(*lists)
        if "" not in self._pieces:
            self._pieces[""] = self._whole([" "])[0]
        new = [x for x in seen if x not in self._pieces]
        # New pieces are encoded in rows; each begins at a token that begins with a space.
        rows = [new[i : i + _JOINED] for i in range(0, len(new), _JOINED)]
        for row, ids in zip(rows, self._whole([" " + " ".join(row) for row in rows])):
            cuts = np.flatnonzero(self._opens[np.frombuffer(ids, "<u4")]) * 4
            for piece, a, b in zip(row, cuts.tolist(), [*cuts[1:].tolist(), len(ids)], strict=True):
                self._pieces[piece] = ids[a:b]

    @staticmethod
    def has_runs(text: str) -> bool:
        """Whether two white-space characters stand side by side."""
        return _RUN.search(text) is not None

    def prepare(self, texts: Sequence[str]) -> None:
        """Learn the pieces of several texts at once, which is faster than one by one."""
        plain = [x.split(" ") for x in texts if x and not self.has_runs(x)]
        self._learn([], [x[1:] for x in plain])

    def piece_lengths(self, first: str, rest: list[str]) -> list[int]:
        """Tokens of a text's first piece, and of each other one with the space before it."""
        known = self._pieces
        new = [x for x in rest if x not in known]
        # Pieces with white space inside are encoded each on its own and not kept.
        own = dict(zip(new, self._whole([" " + x for x in new])))
        head = len(self._whole([first])[0]) if first else 0
        return [head // 4, *(len(known[x] if x in known else own[x]) // 4 for x in rest)]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; None is empty."""
        plain, firsts, lists, odd = [], [], [], []
        out = [b""] * len(texts)
        for i, text in enumerate(texts):
            if not text:
                continue
            if _RUN.search(text):
                odd.append(i)
            else:
                first, *pieces = text.split(" ")
                plain.append(i)
                firsts.append(first)
                lists.append(pieces)
        for i, ids in zip(odd, self._whole([texts[i] for i in odd])):
            out[i] = ids
        self._learn(firsts, lists)
        get = self._pieces.__getitem__
        for i, first, pieces in zip(plain, firsts, lists):
            out[i] = self._firsts[first] + b"".join(map(get, pieces))
        return out
