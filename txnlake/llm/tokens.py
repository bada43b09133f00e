"""Token ids of texts, encoded word by word, and cut into pieces of a sequence's size."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlake.llm.common import chunks

WORD_TOKENIZER = "word_bpe_49k.json"
# Words whose ids a worker remembers at most.
REMEMBERED_WORDS = 700_000
# Kinds of bytes: ASCII letters, other visible ASCII, the first byte of the letters from U+00C0 to
# U+00FF, and their second bytes.
LETTER, OTHER, LATIN_FIRST, LATIN_SECOND = 1, 2, 4, 8
KINDS = bytes(LETTER if chr(i) in string.ascii_letters else 0 if chr(i) in string.whitespace else OTHER if i < 0x80
              else LATIN_FIRST if i == 0xC3 else LATIN_SECOND if i < 0xC0 and i not in (0x97, 0xB7) else 0 for i in range(256))
# Begins the marks that join with some small letters, but not with their capitals.
COMBINING = b"\xcc"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """Results of ``find`` by key.  When ``limit`` are held, the oldest quarter is forgotten: frequent
    keys are soon back and rare ones do not pile up."""

    def __init__(self, find: Callable, limit: int = REMEMBERED_WORDS):
        self.find, self.limit = find, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            for old in list(islice(self, self.limit // 4 + 1)):
                del self[old]
        found = self[key] = self.find(key)
        return found


def parts(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, each also cut where a letter is followed by an ASCII character
    that is none."""
    kinds = np.frombuffer(text.translate(KINDS), np.uint8)
    letter = kinds == LETTER
    letter[1:] |= (kinds[1:] == LATIN_SECOND) & (kinds[:-1] == LATIN_FIRST)
    cuts = np.flatnonzero(letter[:-1] & (kinds[1:] == OTHER)) + 1
    if len(cuts):
        text = np.insert(np.frombuffer(text, np.uint8), cuts, ord(" ")).tobytes()
    if COMBINING not in text:
        text = text.lower()  # of bytes: changes A-Z only
    return text.split()  # of bytes: ASCII white space only


class WordEncoder:
    """Encodes texts for tokenizers whose tokens never span white space.

    The ids of a text are then those of its words in turn, so each different word is encoded once
    and remembered as bytes, which also makes long texts cheap to join.  Words are cut behind
    letters, where the tokenizer splits anyway, so that punctuation makes no further words.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        self.known = Remembered(encode)

    def ids(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, as packed unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, parts(text)))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizers file whose tokens are lower-case and end with words, such
    as ``WORD_TOKENIZER``; special tokens in a text are ordinary text.

    Most words are plain letters.  These need none of the tokenizer's normalising and splitting
    and go straight to its model.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenize = tokenizer.model.tokenize
    in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {i: in_bytes.pre_tokenize_str(chr(i))[0][0] for i in range(128, 256) if chr(i).isalpha()}

    def encode(part: bytes) -> bytes:
        word = part.decode()
        if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):
            ids = [t.id for t in tokenize(word.lower() if word.isascii() else word.lower().translate(letters))]
        else:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    return WordEncoder(encode)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Tokenise ``text``, add ``end_id``, and cut each document every ``size`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).  A NULL or empty
    text is the end id alone.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for part in chunks([len(t.as_buffer()) if t.is_valid else 0 for t in texts]):
                rows, found = [], range(part.start, part.stop)
                for i in found:
                    ids = encoder.ids(texts[i].as_py() or b"") + end
                    total = len(ids) // 4
                    rows += [(i, at, min(size, total - at), total, ids[4 * at: 4 * (at + size)])
                             for at in range(0, total, size)]
                which, start, length, total, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(which)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")
