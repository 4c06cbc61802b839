"""Byte-level BPE encoding and decoding with a public vocabulary.

Two neighbouring bytes that stand together inside no token of the vocabulary can
never be merged.  Words are cut at all such places, the fragments are encoded one
by one, and their ids are joined: the result is that of the whole word.
"""

from __future__ import annotations

import json
from array import array
from functools import cached_property
from hashlib import sha256

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from adlens.llm.common import scan_texts

# How byte-level BPE splits a text into words that are encoded on their own.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KNOWN_WORDS = 300_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {byte: chr(byte if byte in own else next(others)) for byte in range(256)}


class Codec:
    """Encodes and decodes texts with the vocabulary of a tokenizer file's content."""

    def __init__(self, definition: str):
        self.definition = definition

    def __reduce__(self):
        return Codec, (self.definition,)

    @cached_property
    def model(self):
        return Tokenizer.from_str(self.definition).model

    @cached_property
    def parts(self) -> dict:
        return json.loads(self.definition)

    @cached_property
    def letters(self) -> dict[int, str]:
        return byte_letters()

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        """The bytes of every id."""
        values = {letter: byte for byte, letter in self.letters.items()}
        found = {n: bytes(map(values.__getitem__, token)) for token, n in self.parts["model"]["vocab"].items()}
        return found | {t["id"]: t["content"].encode() for t in self.parts["added_tokens"]}

    @cached_property
    def special(self) -> dict[str, bytes]:
        return {t["content"]: array("I", [t["id"]]).tobytes() for t in self.parts["added_tokens"]}

    @cached_property
    def special_split(self) -> regex.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")

    @cached_property
    def joined(self) -> frozenset[str]:
        """Pairs of letters that stand together inside some token."""
        return frozenset(a + b for token in self.parts["model"]["vocab"] for a, b in zip(token, token[1:]))

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    def fragments(self, word: str) -> list[str]:
        """The word in vocabulary letters, cut where no token can reach across."""
        line = "".join(map(self.letters.__getitem__, word.encode()))
        cuts = [i for i in range(1, len(line)) if line[i - 1:i + 1] not in self.joined]
        return [line[a:b] for a, b in zip([0, *cuts], [*cuts, len(line)])]

    def encode_word(self, word: str) -> bytes:
        ids = array("I", [token.id for part in self.fragments(word) for token in self.model.tokenize(part)]).tobytes()
        if len(word) <= 64:  # long ones hardly come again
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> array:
        """The ids of a text, special tokens in it included."""
        found, known = [], self.known
        for part in self.special_split.split(text) if self.special else [text]:
            if part in self.special:
                found.append(self.special[part])
            else:
                found += [known.get(word) or self.encode_word(word) for word in WORDS.findall(part)]
        return array("I", b"".join(found))

    def decode(self, ids: array) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")

    def digests(self, text: str) -> tuple[int, str, str]:
        ids = self.encode(text)
        decoded = self.decode(ids)
        if array("I", [1]).tobytes() != b"\1\0\0\0":
            ids.byteswap()
        return len(ids), sha256(ids.tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()


def token_digests(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``definition`` is the content of a byte-level BPE tokenizer file.  Returns
    the row id, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text in
    UTF-8).  A missing or empty text has no tokens.
    """
    return scan_texts(docs, id_col, text_col, Codec(definition).digests,
                      "n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_ids(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The row id and ``ids``, the tokens of every text."""
    codec = Codec(definition)
    return scan_texts(docs, id_col, text_col, lambda text: (codec.encode(text).tolist(),), "ids array<long>")
