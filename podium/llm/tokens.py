"""Token ids of many texts at once, encoding each distinct piece between cuts only once.

A byte-level tokenizer cuts texts between words, punctuation and line ends before
it merges bytes.  Texts are cut at such places here too, as far as single bytes
show them, so that most pieces repeat many times.  Texts with a special token and
tokenizers that cut texts in other ways are left to the tokenizer as a whole.

The tokenizer would not cut a piece of letters or punctuation any further, so its
model gets many of these as one text, which takes a third of the time.
"""

from __future__ import annotations

import codecs
import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from podium.llm.shingles import byte_buffer, text_slices

#: Latin letters or ASCII punctuation, perhaps after a space: the tokenizer cuts them no further.
WORD = rf"^ ?(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[{re.escape(string.punctuation)}]+)$"
#: A space that the tokenizer keeps with what follows, so that it cuts before it in any text.
AFTER_SPACE = r"^ [^\t-\r\x1c-\x20\x{85}\x{a0}\x{180e}\pZ]"
#: Text bytes to encode at once.
TEXT_BYTES = 1 << 24
#: Text bytes to look for cuts in at once, few enough for a processor's cache.
CUT_BYTES = 1 << 18
#: Characters encoded in one call.
ENCODED_CHARS = 50_000
#: Pieces that the tokenizer gets as one text, and words that its model gets.
JOINED_PIECES, JOINED_WORDS = 2_000, 50


def _byte_characters() -> str:
    """The character that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, and those from U+0100 on for the other bytes.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


BYTE_CHARACTERS = _byte_characters()
#: The character for a byte that no text has in UTF-8, so that no token joins it with others.
NO_BYTE = BYTE_CHARACTERS[255]
#: The same characters, but line ends become NO_BYTE.
WORD_CHARACTERS = BYTE_CHARACTERS[:10] + NO_BYTE + BYTE_CHARACTERS[11:]


#: What the byte of a character, or its first one, says of it; SOLID is no white space for sure.
SOLID, LETTER, MARK, LATIN = 1, 2, 4, 8
KINDS = bytes(
    SOLID * (byte in range(33, 127) or byte in range(0xC3, 0xE1) or byte in range(0xE4, 0xF5))
    + LETTER * (chr(byte) in string.ascii_letters)
    + MARK * (chr(byte) in string.punctuation)
    + LATIN * (byte in range(0xC3, 0xCA))
    for byte in range(256)
)


def _cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces of the joined texts begin, and the end of the last one."""
    cut, solid = np.zeros(len(raw) + 1, bool), np.zeros(len(raw) + 1, bool)
    kinds = np.frombuffer(raw.tobytes().translate(KINDS), np.uint8)
    solid[:-1] = kinds & SOLID
    solid[bounds] = False  # white space that ends a text is one token
    # The last white space before a word stands apart from the rest, and a line end from the word too.
    line = (raw == 10) & solid[1:]
    cut[:-1] = (raw == 32) & solid[1:] | line
    cut[1:] |= line
    before, after = kinds[:-1], kinds[1:]
    # Latin letters of two bytes, without the signs for times and division.
    latin = (before & LATIN != 0) & ((raw[:-1] != 0xC3) | (raw[1:] | 0x20 != 0xB7))
    letter = kinds & LETTER != 0
    letter[1:] |= latin
    cut[1:-1] |= letter[:-1] & (after & MARK != 0)
    # An apostrophe may belong to the letters after it.
    cut[1:-1] |= (before & MARK != 0) & (raw[:-1] != 39) & (after & LETTER != 0)
    cut[bounds] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def _loaded(path: str):
    """The tokenizer in a file, its model alone, and the bytes that each id stands for, loaded once in a worker.

    There is no model alone if the tokenizer doesn't cut texts where ``_cuts`` does.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    model, cutter = tokenizer.model, tokenizer.pre_tokenizer
    # A byte-level vocabulary writes each byte as one character.
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    known = (
        tokenizer.normalizer is None
        and isinstance(cutter, pre_tokenizers.ByteLevel)
        and cutter.use_regex
        and not cutter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges or model.continuing_subword_prefix or model.end_of_word_suffix)
        and [token for token in vocabulary if NO_BYTE in token] == [NO_BYTE]
    )
    return tokenizer, Tokenizer(model) if known else None, sizes


def _encoded(tokenizer, texts: list[str]) -> list[list[int]]:
    """The ids of each text, a few texts at a time since the library's results are large."""
    found, begin, size = [], 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size > ENCODED_CHARS or end == len(texts):
            found += [x.ids for x in tokenizer.encode_batch_fast(texts[begin:end], add_special_tokens=False)]
            begin, size = end, 0
    return found


def _flat(found: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(found), np.uint32)


class PieceEncoder:
    """Encodes texts with one tokenizer file of the tokenizers library."""

    def __init__(self, path: str) -> None:
        self.tokenizer, self.model, self.sizes = _loaded(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text as the tokenizer gives them."""
        return _encoded(self.tokenizer, texts)

    def _words(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces joined, and how many each has, for pieces that match WORD."""
        texts = ["\n".join([*pieces[k : k + JOINED_WORDS], ""]) for k in range(0, len(pieces), JOINED_WORDS)]
        ids = _flat(_encoded(self.model, [codecs.charmap_decode(x.encode(), "strict", WORD_CHARACTERS)[0] for x in texts]))
        ends = ids == self.model.token_to_id(NO_BYTE)
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    def _apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any pieces."""
        found = self._whole(pieces)
        return _flat(found), np.fromiter(map(len, found), np.int64, len(found))

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that match AFTER_SPACE, which the library gets as a few long texts.

        Its cost for each text is far above that for each word.  No token spans two
        pieces, so the bytes that each id stands for tell where a piece ends.
        """
        ids = _flat(self._whole(["".join(pieces[k : k + JOINED_PIECES]) for k in range(0, len(pieces), JOINED_PIECES)]))
        sizes = pc.binary_length(pa.array(pieces, pa.large_string())).to_numpy()
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes)) + 1
        return ids, np.diff(ends, prepend=0)

    def _distinct(self, pieces: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each distinct piece as bytes, which Arrow copies faster than lists."""
        word, spaced = (pc.match_substring_regex(pieces, x).to_numpy(zero_copy_only=False) for x in (WORD, AFTER_SPACE))
        ids, counts, order = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for group, method in ((word, self._words), (~word & spaced, self._joined), (~word & ~spaced, self._apart)):
            if group.any():
                found, count = method(pieces.filter(pa.array(group)).to_numpy(zero_copy_only=False).tolist())
                ids.append(found), counts.append(count), order.append(np.flatnonzero(group))
        ends = np.cumsum(np.concatenate(counts)) * ids[0].itemsize
        found = pa.Array.from_buffers(pa.large_binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(np.concatenate(ids))])
        return found.take(pa.array(np.argsort(np.concatenate(order))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and the n + 1 row boundaries; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.full(len(texts), self.model is None)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        split = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        raw, bounds = byte_buffer(split)
        blocks = [(bounds[start], bounds[start : stop + 1]) for start, stop in text_slices(split, CUT_BYTES)]
        cuts = np.concatenate([*(begin + _cuts(raw[begin : own[-1]], own - begin)[:-1] for begin, own in blocks), bounds[-1:]])
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)])
        pieces = pieces.dictionary_encode()
        raw, ends = byte_buffer(self._distinct(pieces.dictionary).take(pieces.indices))
        ids, rows = raw.view(np.uint32), ends[np.searchsorted(cuts, bounds)] // 4
        if not whole.any():
            return ids, rows
        each = np.split(ids, rows[1:-1])
        at = np.flatnonzero(whole)
        for row, found in zip(at, self._whole(texts.filter(pa.array(whole)).to_pylist()), strict=True):
            each[row] = np.array(found, np.uint32)
        return np.concatenate(each), np.concatenate([[0], np.cumsum([len(x) for x in each])])
