"""Tokenizer results per distinct piece of text, so that repeated words are tokenized once.

A tokenizer splits text into pre-tokens and encodes each alone. Cutting a text
where its pattern always cuts gives pieces whose encodings add up to that of
the whole text, and most pieces repeat. Workers keep what they have seen.
"""

from __future__ import annotations

import re
from struct import pack

# Pieces a worker gathers before it drops those not met since the last time it had gathered as many.
# It holds twice as many at most. Results do not depend on it.
REMEMBERED = 500_000
# A longer piece is encoded each time it comes, so that the memory stays bounded.
LONGEST = 48

# A word of Latin letters with marks behind it, and perhaps a second one on the
# next line. The groups are the pre-tokens of all tokenizers supported here. İ is
# left out, as its lower case is a letter and a mark.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-įı-ɏ]+", "[.,;:!?]+"
_PLAIN = re.compile(f"( ?{_LETTERS})({_MARKS})?(?:(\n)({_LETTERS})({_MARKS})?)?")

_tokenizers: dict[tuple[str, bool], object] = {}


def load_tokenizer(path: str, specials_as_text: bool = False):
    """The tokenizer of a JSON file, read once per Python process.

    With ``specials_as_text`` a special token's string inside a text is ordinary text.
    """
    if (path, specials_as_text) not in _tokenizers:
        from tokenizers import Tokenizer

        tokenizer = _tokenizers[path, specials_as_text] = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = specials_as_text
    return _tokenizers[path, specials_as_text]


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level tokenizers write for each byte, as a table for str.translate."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


class PieceMemory(dict):
    """Maps a piece of text to its token ids (uint32 bytes) or to their number.

    Plain words go straight to the tokenizer's merge model; all else takes the
    tokenizer's full path, which gives the same ids more slowly.
    """

    def __init__(self, path: str, counts: bool = False, specials_as_text: bool = False):
        super().__init__()
        self.older: dict = {}
        tokenizer = load_tokenizer(path, specials_as_text)
        self.encode, self.merge = tokenizer.encode, tokenizer.model.tokenize
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else None
        self.counts, self.table = counts, _byte_letters()

    def __missing__(self, piece: str):
        value = self.older.get(piece)
        if value is None:
            value = self.tokenize(piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value

    def tokenize(self, piece: str):
        """The value of a piece not met before."""
        if piece.isascii() and (piece[1:] if piece[:1] == " " else piece).isalpha():
            # The commonest case by far; in ASCII only the space is written differently.
            return self.merged((self.normalize(piece) if self.normalize else piece).replace(" ", self.table[32]))
        plain = _PLAIN.fullmatch(piece)
        if plain is None:
            ids = self.encode(piece, add_special_tokens=False).ids
            return len(ids) if self.counts else pack(f"<{len(ids)}I", *ids)
        if plain.end(1) < len(piece):
            parts = [self[p] for p in plain.groups() if p]
            return sum(parts) if self.counts else b"".join(parts)
        word = self.normalize(piece) if self.normalize else piece
        return self.merged(word.encode().decode("latin-1").translate(self.table))

    def merged(self, shown: str):
        """The value of one pre-token, written in the tokenizer's own letters."""
        tokens = self.merge(shown)
        return len(tokens) if self.counts else pack(f"<{len(tokens)}I", *[t.id for t in tokens])


_memories: dict[tuple[str, bool], PieceMemory] = {}


def memory_of(path: str, counts: bool = False) -> PieceMemory:
    """This worker's memory for one tokenizer file."""
    if (path, counts) not in _memories:
        _memories[path, counts] = PieceMemory(path, counts)
    return _memories[path, counts]


_BEFORE_WORD = re.compile(r" (?=\S)")
_ODD_SPACE = re.compile(r" (?:\s|$)")


def pieces_with_space(text: str) -> list[str]:
    """Cut before each space that a word follows; joined, the pieces are the text again.

    Byte-level tokenizers attach one space to the word after it, so no
    pre-token reaches across such a place.
    """
    parts = _BEFORE_WORD.split(text) if _ODD_SPACE.search(text) else text.split(" ")
    return parts[:1] + [" " + p for p in parts[1:]]


def pieces_without_space(text: str) -> list[str]:
    """The stretches between spaces and line breaks, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")
