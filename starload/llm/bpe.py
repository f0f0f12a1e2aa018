"""Byte-pair encoding of whole texts with public tokenizer files.

A text is encoded as a tree: it is halved until the leaves are short, leaves
are cut into tiles on their own, and at each join a window around the seam is
cut again. The window grows until it shares a tile with the left half and one
with the right half; between those two tiles the window's cut replaces both
halves'. Each neighbouring pair of tiles then comes from one consistent cut, so
the result is the cut of the whole text.

Tiles are first the pieces of the tokenizer's own split pattern. A piece longer
than ``LONG_PIECE`` bytes (text without any place to split) goes through the
same tree again, with tokens as its tiles. The ids of short pieces are
remembered, because a corpus repeats its words far more often than it
makes new ones.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import normalizers

LEAF = 8192
LONG_PIECE = 256
#: The library's own composition of characters: Python's knows newer combining marks.
COMPOSED = normalizers.NFC()
WINDOW = 64
#: Most pieces that a worker remembers.
REMEMBERED = 200_000
BYTE_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words, single digits and runs of marks, each with the white space before it,
#: which these tokenizers drop. The second pattern says the same of ASCII texts.
WORD_SPLIT = r"\s*(?:\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+)|\s+"
ASCII_WORD_SPLIT = r"[ \t-\r]*(?:[A-Za-z]+|[0-9]|'(?:s|t|re|ve|m|ll|d)|[^ \t-\rA-Za-z0-9]+)|[ \t-\r]+"

Tiles = list[str]


def cut_as_tree(text: str, cut: Callable[[str], Tiles], leaf: int = LEAF, window: int = WINDOW) -> Tiles:
    """The tiles of ``text``, from the tiles of its halves."""
    if len(text) <= leaf:
        return cut(text)
    middle = len(text) // 2
    return join_tiles(cut_as_tree(text[:middle], cut, leaf, window), cut_as_tree(text[middle:], cut, leaf, window),
                      cut, window)


def join_tiles(left: Tiles, right: Tiles, cut: Callable[[str], Tiles], window: int = WINDOW) -> Tiles:
    """Tiles of two neighbouring texts made one, by cutting a growing window
    around their seam until it agrees with both. The last tile before an
    artificial end may be wrong, so it never counts as agreement."""
    while True:
        i, before = len(left), 0
        while i > 0 and before < window:
            i -= 1
            before += len(left[i])
        j, after = 0, 0
        while j < len(right) and after < window:
            after += len(right[j])
            j += 1
        middle = cut("".join(left[i:]) + "".join(right[:j]))
        ends = list(accumulate(map(len, middle), initial=0))
        spans = {span: k for k, span in enumerate(zip(ends, ends[1:-1]))}
        keep_left, start = 0, 0
        if i:
            shared = _shared(left[i:-1], 0, spans)
            keep_left, start = (i + shared[0][0] + 1, shared[0][1] + 1) if shared else (0, None)
        keep_right, end = j, len(middle)
        if j < len(right):
            shared = _shared(right[:j], before, spans)
            keep_right, end = shared[-1] if shared else (0, None)
        if start is not None and end is not None:
            return left[:keep_left] + middle[start:end] + right[keep_right:]
        window *= 2


def _shared(tiles: Tiles, at: int, spans: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """Tiles that the window has too: their places here and there."""
    ends = list(accumulate(map(len, tiles), initial=at))
    return [(k, spans[span]) for k, span in enumerate(zip(ends, ends[1:])) if span in spans]


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The letter that byte-level tokenizers write for each byte: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


@lru_cache(maxsize=1)
def _assigned() -> np.ndarray:
    """Whether Python's Unicode tables know a character. Libraries differ on
    others, so texts that hold any are left to the tokenizer's own rules."""
    return np.array([unicodedata.category(chr(c)) not in ("Cn", "Cs") for c in range(sys.maxunicode + 1)])


def _known_characters(text: str) -> bool:
    return text.isascii() or bool(_assigned()[np.frombuffer(text.encode("utf-32-le"), "<u4")].all())


class Pieces(dict):
    """Ids of pieces as little-endian 32-bit integers, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= LONG_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Encodes and decodes as the ``tokenizers`` library does with the same
    file, without truncation, padding or added special tokens.

    Two kinds of files are known: byte-level ones that keep white space, and
    ones with word ends that fold case and drop white space.
    """

    END = "\ue000"  # closes a word while its tokens are worked out

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        self.end = b"\xff" if self.suffix else b""
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        ids = settings["model"]["vocab"] | self.special
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        values = {letter: b for b, letter in enumerate(byte_letters())}
        # Vocabularies number their merges in order. A word end is the byte 0xFF, which no UTF-8 text holds.
        ranks = {bytes(values[c] for c in token.removesuffix(self.suffix))
                 + (self.end if token.endswith(self.suffix) else b""): i
                 for i, token in enumerate(self.tokens) if token and token not in self.special}
        self.merges = tiktoken.Encoding(path, pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.values = [bytes(values.get(c, 63) for c in token) for token in self.tokens]
        self.split, self.ascii_split = regex.compile(WORD_SPLIT).findall, re.compile(ASCII_WORD_SPLIT).findall
        self.byte_split = regex.compile(BYTE_SPLIT).findall
        self.pieces = Pieces(self._piece)

    @cached_property
    def library(self):
        """The library's own tokenizer, which only rare texts need."""
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(self.path)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not _known_characters(text):
            return _packed(self.library.encode(text, add_special_tokens=False).ids)
        if "<|" not in text:
            return self._plain(text)
        return b"".join(_packed([self.special[part]]) if part in self.special else self._plain(part)
                        for part in self.special_pattern.split(text))

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.suffix:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return b"".join(map(self.values.__getitem__, numbers)).decode("utf-8", "replace")

    def _plain(self, text: str) -> bytes:
        if self.suffix:  # these tokenizers compose and fold characters one by one, a final sigma too
            if text.isascii():
                return self._joined(text.lower(), self.ascii_split)
            return self._joined(COMPOSED.normalize_str(text).replace("\u03a3", "\u03c3").lower(), self.split)
        if _has_long_piece(text):
            return self._joined(text, self.byte_split)
        return _packed(self.merges.encode_ordinary(text))

    def _joined(self, text: str, split: Callable[[str], Tiles]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, cut_as_tree(text, split)))

    def _piece(self, piece: str) -> bytes:
        if self.suffix and piece[0].isspace():
            piece = piece.lstrip(" \t\n\r\f\v") if piece.isascii() else regex.sub(r"^\s+", "", piece)
            if not piece:
                return b""
        if len(piece) <= LONG_PIECE:
            return _packed(self.merges._encode_single_piece(piece.encode() + self.end))
        letters = byte_letters()
        whole = "".join(letters[b] for b in piece.encode()) + self.END * bool(self.suffix)
        return _packed([self.library.token_to_id(tile.replace(self.END, self.suffix))
                        for tile in cut_as_tree(whole, self._tokens, LONG_PIECE)])

    def _tokens(self, part: str) -> Tiles:
        """Tokens of a part of one piece, without word ends but for a true one."""
        body = part.removesuffix(self.END)
        tiles = [t.value.removesuffix(self.suffix) for t in self.library.model.tokenize(body)]
        if body != part:
            tiles[-1:] = ["".join(tiles[-1:]) + self.END]
        return tiles


def _has_long_piece(text: str) -> bool:
    """Whether a piece may fill a whole block, which would take the merges too long."""
    return any(len(text[at:at + LEAF // 2].split(None, 1)) < 2 for at in range(0, len(text) - LEAF // 2, LEAF // 2))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The worker's codec for a tokenizer file, with what it remembers."""
    return Codec(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, path: str, text: str = "text", tokens: bool = False) -> DataFrame:
    """``docs`` without its text, with ``n_tokens``, ``ids_sha256`` (of the ids
    as little-endian 32-bit integers) and ``decoded_sha256`` (of the decoded
    text). With ``tokens``, the packed ids follow as ``ids``. A null text counts
    as empty and has no tokens. Other columns pass through, unless named alike."""
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * tokens

    @F.arrow_udf(schema)
    def encoded(texts: pa.Array) -> pa.Array:
        own, rows = codec(path), []
        for value in texts:
            ids = own.encode(value.as_py() or "")
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(own.decode(ids).encode()).hexdigest(), *[ids] * tokens))
        columns = list(zip(*rows)) if rows else [()] * (3 + tokens)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.binary()]
        names = ["n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names[:len(columns)])

    made = ["n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * tokens]
    kept = [c for c in docs.columns if c not in (text, *made)]
    return docs.select(*kept, encoded(F.col(text)).alias("_encoded")).select(*kept, "_encoded.*")
