"""Encode whole collections with a byte-pair tokenizer and decode them again.

Texts are cut into chunks of several words where a rolling hash of the last two words says so, so
texts that share a passage share its chunks wherever it stands. Each chunk is encoded and decoded
once per Python worker while it is remembered. The joints between chunks are repaired: where
encoding both sides together differs from encoding them apart, they become one chunk, and so on
until both ways agree. A new chunk is put together in the same way from its words, which recur far
more often than chunks, so that the tokenizer itself sees few texts twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from quarry.llm.words import SPACES, Words, window_hashes, word_slices

#: Chunks that a Python worker remembers before it starts afresh. Workers outlive their tasks and
#: hold on to what they remember, so this memory is missing in whatever runs next.
REMEMBERED = 30_000
#: Words, or runs of words that cannot be encoded apart, that a Python worker remembers from recent
#: texts. As many from the texts before stay at hand, and those that recur are taken over.
REMEMBERED_WORDS = 250_000
#: Tokens after which rows are handed back to Spark.
BATCH_TOKENS = 1 << 19
#: Words of a chunk on average.
CHUNK = 16

_encoders: dict[str, "ChunkEncoder"] = {}


class ChunkEncoder:
    """A tokenizer that remembers the chunks and joints it has seen."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.joints: dict[int, bool] = {}
        #: Tokens as decimal text, decoded text and number of tokens.
        self.words: dict[bytes, tuple[bytes, str, int]] = {}
        self.older_words: dict[bytes, tuple[bytes, str, int]] = {}
        one, two = self.encode("a"), self.encode("b")
        self.glue = " " if self.decode(one + two) == self.decode(one) + " " + self.decode(two) else ""
        #: Whether white space around a text leaves no token.
        self.trims = self.encode(" a\n") == self.encode("a") and not self.encode(" \n")
        self.forget()

    def forget(self) -> None:
        self.codes: dict[bytes, int] = {}
        self.ids: list[bytes] = []
        self.texts: list[str] = []
        self.sizes: list[int] = []

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def learn(self, words: list[bytes]) -> None:
        """Encode and decode the words that are not remembered."""
        new = [x for x in dict.fromkeys(words) if x not in self.words]
        self.words.update((x, self.older_words[x]) for x in new if x in self.older_words)
        new = [x for x in new if x not in self.older_words]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False)]
            back = self.tokenizer.decode_batch(found, skip_special_tokens=False)
            self.words.update((x, (" ".join(map(str, ids)).encode(), text, len(ids))) for x, ids, text in zip(new, found, back))

    def codes_of(self, chunks: list[bytes], words: list[bytes], cuts: list[int]) -> list[int]:
        """Where the tokens and text of each chunk are kept; new chunks are put together first.

        Chunk ``i`` consists of ``words[cuts[i]:cuts[i + 1]]``.
        """
        if len(self.codes) > REMEMBERED:
            self.forget()
        if len(self.words) > REMEMBERED_WORDS:
            self.older_words, self.words = self.words, {}
        new = {c: i for i, c in enumerate(chunks) if c not in self.codes}
        self.learn([x for i in new.values() for x in words[cuts[i]:cuts[i + 1]]])
        for chunk, i in new.items():
            parts = [p for p in map(self.words.__getitem__, words[cuts[i]:cuts[i + 1]]) if p[2]]
            self.codes[chunk] = len(self.ids)
            self.ids.append(b" ".join([p[0] for p in parts]))
            self.texts.append(self.glue.join([p[1] for p in parts]))
            self.sizes.append(sum([p[2] for p in parts]))
        return [self.codes[c] for c in chunks]

    def joins(self, left: bytes, gap: bytes, right: bytes) -> bool:
        """Whether two neighbours give the same tokens and text together as apart."""
        a, b, both = (self.encode(x.decode()) for x in (left, right, left + gap + right))
        return both == a + b and (
            not a or not b or self.decode(both) == self.decode(a) + self.glue + self.decode(b))


def encoder(model: str) -> ChunkEncoder:
    """The encoder for a tokenizer file's content, built once per Python process."""
    name = hashlib.sha1(model.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = ChunkEncoder(model)
    return _encoders[name]


def _apart(own: ChunkEncoder, w: Words, text: np.ndarray, data: bytes) -> np.ndarray:
    """For every word of a slice but the last, whether it can be encoded apart from the next one.

    What matters is the bytes around the white space, so each such kind is tried out once.
    """
    apart = text[1:] != text[:-1]
    inner = np.flatnonzero(~apart)
    ends, starts = w.ends[inner], w.starts[inner + 1]
    kinds = (w.data[ends - 1].astype(np.int64) << 16) | (w.data[ends].astype(np.int64) << 8) | w.data[starts]
    found, where, kind = np.unique(kinds, return_index=True, return_inverse=True)
    for k, i in zip(found.tolist(), inner[where].tolist()):
        if k not in own.joints:
            own.joints[k] = own.joins(data[w.starts[i]:w.ends[i]], data[w.ends[i]:w.starts[i + 1]], data[w.starts[i + 1]:w.ends[i + 1]])
    apart[inner] = np.array([own.joints[k] for k in found.tolist()], bool)[kind]
    return apart


def _runs(w: Words, ends: np.ndarray, data: bytes) -> tuple[list[bytes], np.ndarray]:
    """The bytes of consecutive runs of words and each run's last word; ``ends`` marks where runs end."""
    last = np.flatnonzero(np.append(ends, True)[:len(w.starts)])
    first = np.append(0, last + 1)[:len(last)]
    return [data[a:b] for a, b in zip(w.starts[first].tolist(), w.ends[last].tolist())], last


def encoded_texts(own: ChunkEncoder, texts: pa.Array) -> Iterator[tuple[int, bytes, str]]:
    """Number of tokens, ids as decimal text, and decoded text, for every text in order."""
    for w in word_slices(texts):
        text = np.repeat(np.arange(len(w)), np.diff(w.rows))
        data = w.data.tobytes()
        apart = _apart(own, w, text, data)
        chosen = (text[1:] != text[:-1]) | (window_hashes(w.hashes, 2) % np.uint64(CHUNK) == 0)
        words, stop = _runs(w, apart, data)
        chunks, last = _runs(w, apart & chosen, data)
        codes = own.codes_of(chunks, words, np.append(0, np.searchsorted(stop, last) + 1).tolist())
        cuts = np.searchsorted(text[last], np.arange(len(w) + 1)).tolist()
        for i in range(len(w)):
            a, b = w.offsets[i], w.offsets[i + 1]
            if not own.trims and b > a and (SPACES[w.data[a]] or SPACES[w.data[b - 1]]):
                ids = own.encode(data[a:b].decode())
                yield len(ids), " ".join(map(str, ids)).encode(), own.decode(ids)
                continue
            mine = [c for c in codes[cuts[i]:cuts[i + 1]] if own.sizes[c]]
            yield sum(own.sizes[c] for c in mine), b" ".join([own.ids[c] for c in mine]), own.glue.join([own.texts[c] for c in mine])


def _digests(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            n, ids, back = [], [], []
            for size, written, text in encoded_texts(own, batch["text"]):
                n.append(size)
                ids.append(hashlib.sha256(written).hexdigest())
                back.append(hashlib.sha256(text.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(back, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def _tokens(model: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            ids, back, ends = [], [], [0]
            for done, (size, written, text) in enumerate(encoded_texts(own, batch["text"]), 1):
                ids.append(np.array(written.split(), np.int32))
                back.append(text)
                ends.append(ends[-1] + size)
                if ends[-1] >= BATCH_TOKENS or done == batch.num_rows:
                    rows = batch.slice(done - len(back), len(back))
                    tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                    yield pa.RecordBatch.from_arrays([*[rows[c] for c in names], tokens, pa.array(back, pa.string())], [*names, "token_ids", "decoded"])
                    ids, back, ends = [], [], [0]
    return run


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the word tokenizer in the folder ``TOKENIZER_DIR``.

    The content travels with the tasks, so executors need no file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def with_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids`` and the text ``decoded`` from them. Null counts as an empty text, which
    has no tokens. Columns of these two names are replaced."""
    kept = docs.drop("token_ids", "decoded")
    schema = kept.select("*").schema.add("token_ids", ArrayType(IntegerType())).add("decoded", "string")
    return kept.mapInArrow(_tokens(read_tokenizer(path), kept.columns), schema)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them."""
    return docs.select("doc_id", "text").mapInArrow(
        _digests(read_tokenizer(path)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
