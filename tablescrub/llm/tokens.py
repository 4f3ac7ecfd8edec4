"""Token ids of texts, with the work shared between equal words.

White space always separates tokens for a tokenizer whose pre-tokenizer drops
it, so a text's ids are those of its words in a row. Words repeat far more
than texts do: each worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import os
import sys
from array import array
from types import ModuleType

from tokenizers import Tokenizer

#: Words that a worker remembers before it forgets those that it hasn't met since the last such time.
REMEMBERED_WORDS = 500_000
#: Longer words are too rare to remember.
LONGEST_WORD = 40
#: Marks that may end a word and never are one unit with its letters.
MARKS = ".,;:!?)]}#$%&*|\""
#: The characters that stand for bytes in the vocabulary of a byte-level model: their own, or else the next from U+0100 on.
OTHER_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LETTERS = [chr(0x100 + OTHER_BYTES.index(byte) if byte in OTHER_BYTES else byte) for byte in range(256)]
#: How such a vocabulary spells each Latin-1 letter. These have a single lower-case form and no other spelling.
SPELLINGS = ["".join(BYTE_LETTERS[byte] for byte in chr(k).lower().encode()) for k in range(256)]
#: Shows whether a tokenizer treats words as this module does.
PROBE = "The QUICK, brown fox's 12 dogs (and) cats; it ISN'T \"über\" Straße!\nA  new line.\tÉND #1 a&b "


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _lowered(text: str) -> str:
    """The text in lower case, so that more of its words are equal; as it is if it has letters beyond Latin-1."""
    return text.lower() if _is_latin(text) else text


class WordIds(dict):
    """The ids of words as little-endian unsigned 32-bit integers; a word not yet met is encoded when asked for."""

    def __init__(self, tokenizer: Tokenizer, earlier: dict[str, bytes]):
        super().__init__({"": b""})
        self.tokenizer, self.tokenize, self.earlier = tokenizer, tokenizer.model.tokenize, earlier

    def __missing__(self, word: str) -> bytes:
        if word in self.earlier:
            ids = self.earlier[word]
        elif word.isalpha() and (word.isascii() or _is_latin(word)):  # only its case is changed before its bytes meet the model
            units = word.lower() if word.isascii() else word.translate(SPELLINGS)
            ids = array("I", [token.id for token in self.tokenize(units)]).tobytes()
        elif (letters := word.rstrip(MARKS)) is not word and letters.isalpha():
            ids = self[letters] + self[word[len(letters) :]]
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids


class WordTokenizer:
    """Encodes texts with a tokenizer file; ``closing`` is an id put after each text.

    Words are remembered if the file lower-cases texts, drops white space and
    parts letters from marks. With any other file each text is encoded whole.
    """

    def __init__(self, definition: str, closing: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.closing = array("I", [closing]).tobytes()
        self.known = WordIds(self.tokenizer, {})
        self.by_word = True
        self.by_word = self.encode([PROBE]) == [self._whole(PROBE)]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + self.closing

    @classmethod
    def shared(cls, definition: str, closing: int) -> WordTokenizer:
        """This worker's tokenizer, which outlives the task: workers are used for many tasks."""
        module = sys.modules.setdefault("_tablescrub_worker", ModuleType("_tablescrub_worker"))
        key = (hash(definition), closing)
        if getattr(module, "key", None) != key:
            module.key, module.tokenizer = key, cls(definition, closing)
        return module.tokenizer

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, the closing id included, as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [self._whole(t or "") for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = WordIds(self.tokenizer, dict(self.known))
        ids_of = self.known.__getitem__
        return [b"".join(map(ids_of, _lowered(t or "").replace("\n", " ").split(" "))) + self.closing for t in texts]


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()
