"""Byte-level BPE encoding of whole texts inside Spark tasks.

No token of a byte-level vocabulary crosses from a word into the space after
it, so a text's ids are the ids of its words, each taken with the space before
it. A worker encodes every distinct word once and reuses the ids, which is
several times faster than encoding running text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import islice

# Other white space beside a space takes part in how that space is encoded: such a text is encoded in one go.
_MIXED_SPACE = re.compile(r" (?:\s|(?<=\s ))")
# A line break between words, and a comma or full stop after a letter or digit, are always encoded on their
# own. Taking them off the words leaves fewer distinct ones. Control characters stand for them; a text that
# has those itself is encoded in one go.
_BREAK, _BREAK_SIGN = re.compile(r"\n(?<=\S\n)(?=\S)"), "\x03"
_STOPS = [(re.compile(", (?<=[^\\W_], )"), "\x01"), (re.compile(r"\. (?<=[^\W_]\. )"), "\x02")]
# Words kept per worker; the memory of distinct words is bounded by it.
CACHED_WORDS = 1_000_000

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition at `path`, by default byte_bpe_50k.json in $TOKENIZER_DIR.

    It is read once where the job is defined and travels with the tasks, so
    the executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encode texts to unsigned 32-bit ids, remembering the ids of words.

    The name of a special token inside a text becomes that token, as the tokenizers library does by default.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # They end words where no space does, so texts that hold one are encoded in one go.
        self._names = [t["content"] for t in json.loads(definition).get("added_tokens") or ()]
        self._known: dict[str, bytes] = {}
        self._stops = dict(zip("\x01\x02", self._ids([",", "."])))

    def _words(self, text: str) -> list[str] | None:
        if ("\x01" in text or "\x02" in text or _BREAK_SIGN in text or any(n in text for n in self._names)
                or _MIXED_SPACE.search(text)):
            return None
        text = _BREAK.sub(f" {_BREAK_SIGN}", text)
        for stop, sign in _STOPS:
            text = stop.sub(f" {sign} ", text)
        return text.split(" ")

    def _ids(self, parts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of whole texts, 4 bytes each; null and empty texts have none."""
        words = [self._words(t) if t else None for t in texts]
        needed = set().union(*(w[1:] for w in words if w))
        if len(self._known) + len(needed) > CACHED_WORDS:
            # Words met first are the most frequent ones.
            self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))
        self._known.update(self._stops)
        new = list(needed.difference(self._known))
        self._known.update(zip(new, self._ids(["\n" + w[1:] if w[:1] == _BREAK_SIGN else " " + w for w in new])))
        # What stands before the first space, and texts that can't be split.
        whole = iter(self._ids([w[0] if w else t for t, w in zip(texts, words) if t]))
        known = self._known.__getitem__
        return [next(whole) + b"".join(map(known, w[1:] if w else ())) if t else b"" for t, w in zip(texts, words)]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per worker process, so later tasks find the words of earlier ones."""
    return WordEncoder(definition)
