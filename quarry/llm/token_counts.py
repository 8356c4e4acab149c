"""Count the tokens of texts without keeping any.

Texts go to the tokenizer in batches of about the same number of bytes, and only lengths come
back. A long text is cut first, so that it fills several batches instead of one huge one. Cuts are
safe where a single space stands between two letters or digits, if the tokenizer starts a new
token at every such space; this is tried out when the tokenizer is loaded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import read_tokenizer

#: Bytes of text that are encoded at once.
BATCH_BYTES = 1 << 20
#: Characters after which a text is cut at the next safe place.
PIECE_CHARS = 1 << 16

_SAFE = re.compile(r"(?<=[^\W_]) (?=[^\W_])")

_counters: dict[str, "TokenCounter"] = {}


class TokenCounter:
    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder().values()
        tried = ("the cat", "x1 2y", "été 漢字", "don't stop")
        self.cuts = not any(t.lstrip or t.rstrip or " " in t.content for t in added) and all(
            self.ids(t) == self.ids(t[:k]) + self.ids(t[k:]) for t in tried for k in [t.index(" ")])

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pieces(self, text: str) -> Iterator[str]:
        start = 0
        while self.cuts and len(text) - start > PIECE_CHARS:
            safe = _SAFE.search(text, start + PIECE_CHARS)
            if not safe:
                break
            yield text[start:safe.start()]
            start = safe.start()
        yield text[start:] if start else text

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text; null counts as empty."""
        counts = np.zeros(len(texts), np.int64)
        batch, owners, size = [], [], 0
        for i, text in enumerate(texts):
            for piece in self.pieces(text.as_py() or ""):
                batch.append(piece)
                owners.append(i)
                size += len(piece.encode())
                if size >= BATCH_BYTES:
                    self._add(counts, batch, owners)
                    batch, owners, size = [], [], 0
        self._add(counts, batch, owners)
        return counts

    def _add(self, counts: np.ndarray, batch: list[str], owners: list[int]) -> None:
        found = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        np.add.at(counts, np.array(owners, np.int64), np.fromiter(map(len, found), np.int64, len(found)))


def counter(model: str) -> TokenCounter:
    """The counter for a tokenizer file's content, built once per Python process."""
    if model not in _counters:
        _counters[model] = TokenCounter(model)
    return _counters[model]


def token_counts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document.

    ``path`` names a tokenizer file of the library ``tokenizers``; by default the byte-level one in
    the folder ``TOKENIZER_DIR``. No begin, end or other special tokens are added; their strings
    inside a text count as the file says. Null and empty texts have neither bytes nor tokens,
    repeated rows each count, and other columns are left out.
    """
    model = read_tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(own.lengths(batch["text"]))], ["doc_id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
