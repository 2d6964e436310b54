"""Token ids of texts, from a public tokenizer's file, with known words remembered.

The tokenizers of both supported kinds (byte-level BPE that keeps spaces, and BPE
with word ends that drops them) start a new piece wherever white space follows
other characters. A text is therefore the concatenation of its units, each some
white space and the word after it, and a unit has the same ids in every text.
A worker encodes a unit once and then looks it up while it keeps coming. Tokenizers of
other kinds encode whole texts through the library.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

UNITS = re.compile(r"\s*\S+|\s+\Z")
#: U+001C to U+001F are white space for Python, but not for the tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")
UNITS_AROUND_SEPARATORS = re.compile("[^\\S\x1c-\x1f]*[\\S\x1c-\x1f]+|[^\\S\x1c-\x1f]+\\Z")
#: White space other than spaces and line ends.
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Marks after a word that the tokenizers never join to it.
MARKS = ".,;:!?&*$%#"
#: Units that a worker remembers at least, twice that at most; about 90 MB.
REMEMBERED = 200_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as a letter: itself if it prints, else the next code point from 256."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(prints)]
    return {b: 256 + i for i, b in enumerate(others)}


class Remembered(dict):
    """Results of ``find`` for keys that came up lately.

    When there are too many, those that aren't asked for again until there are as many new ones are forgotten.
    """

    def __init__(self, find: Callable[[str], bytes], most: int = REMEMBERED):
        self.find, self.most, self.earlier = find, most, {}

    def __missing__(self, key: str) -> bytes:
        found = self.earlier.get(key)
        if found is None:
            found = self.find(key)
        if len(self) >= self.most:
            self.earlier = dict(self)
            self.clear()
        self[key] = found
        return found


def _is_plain(text: str) -> bool:
    """Whether there is just one space or line end between any two words, and no other white space."""
    return bool(text) and not text[0].isspace() and not text[-1].isspace() and not any(
        pair in text for pair in ("  ", " \n", "\n ", "\n\n")) and not OTHER_SPACE.search(text)


class Encoder:
    """Encodes texts exactly as the library does, as packed little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        before, change = json.dumps(config["pre_tokenizer"]), json.dumps(config["normalizer"])
        self.keeps_spaces = change == "null" and '"use_regex": true' in before and '"add_prefix_space": false' in before
        self.drops_spaces = '"Lowercase"' in change and "^\\\\s" in before and '"invert": true' in before
        self.letters = _byte_letters()
        self.piece = self.library.model.tokenize
        self.units, self.words = Remembered(self._unit), Remembered(self._word)
        self.following = Remembered(lambda word: self._unit(word if word[0] == "\n" else " " + word))
        self.tails = Remembered(self._whole)

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _unit(self, unit: str) -> bytes:
        """Ids of a unit: a plain word goes straight to the merges, anything else through the library."""
        if not (self.keeps_spaces or self.drops_spaces):
            return self._whole(unit)
        if self.keeps_spaces and unit[0] == "\n" and not unit[1:2].isspace() and len(unit) > 1:
            return self.tails["\n"] + self._unit(unit[1:])
        text = unit[1:] if unit[0] == " " else unit
        word = text.rstrip(MARKS)
        if not word.isalpha() or not (word.isascii() or self.keeps_spaces or max(word) <= "į"):
            return self._whole(unit)
        letters = word.lower() if self.drops_spaces else " " + word if text is not unit else word
        if len(word) == len(text):
            return self._word(letters)
        return self.words[letters] + self.tails[text[len(word):]]

    def _word(self, letters: str) -> bytes:
        letters = letters.replace(" ", "Ġ") if letters.isascii() else letters.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.piece(letters)]).tobytes()

    def split(self, text: str) -> list[str]:
        """The units of a text; joined they give the text."""
        if not (self.keeps_spaces or self.drops_spaces):
            return [text]
        return (UNITS_AROUND_SEPARATORS if SEPARATORS.search(text) else UNITS).findall(text)

    def ids_of(self, units: list[list[str]]) -> list[bytes]:
        """The joined ids of each list of units."""
        return [b"".join(map(self.units.__getitem__, found)) for found in units]

    def _ids(self, text: str) -> bytes:
        """The ids of a text, split in the fastest way that its white space and the tokenizer allow."""
        if self.drops_spaces and not SEPARATORS.search(text):
            try:
                text.encode("latin-1")
            except UnicodeEncodeError:
                return b"".join(map(self.units.__getitem__, text.split()))
            # Python and the tokenizers agree on the small letters of these characters.
            return b"".join(map(self.units.__getitem__, text.lower().split()))
        if self.keeps_spaces and _is_plain(text):
            first, *words = text.replace("\n", " \n").split(" ")
            return self.units[first] + b"".join(map(self.following.__getitem__, words))
        return self.ids_of([self.split(text)])[0]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        return map(self._ids, texts)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for the file at ``path``; loaded once for all its tasks."""
    return Encoder(path)
