"""Byte-pair encoding by a tokenization automaton, and decoding by its labels.

The automaton accepts exactly the token sequences that merging produces; its
state is the token read last. Merges are added one after another. The gadget for
the merge u v -> w takes the arc v from the state u, gives w the arcs that lead
to u, and lets w go on as v does. So an arc's lifetime follows from those of its
parts, and it is compiled when it is first asked for.

Read letter by letter, a word walks a transition table. Each entry is a prefix and
its last token: the only one with an arc from the last token of the prefix before
it. Words share the entries of common prefixes. Decoding emits the labels of the
tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words, and table entries, that one Python worker remembers before it starts anew.
REMEMBERED = 600_000
#: No more stay from one batch of texts to the next, since a worker that waits or does other work holds them too.
KEPT = 50_000
#: Longer prefixes are not shared between words.
SHARED_LETTERS = 40

_ALWAYS = 1 << 60


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Tokenizer:
    """Encodes like the library the vocabulary file is made for."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.label = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.merge_of: dict[int, tuple[int, int, int]] = {}
        self.merged: dict[int, int] = {}
        for number, merge in enumerate(model["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            self.merge_of[self.ids[u + v]] = self.ids[u], self.ids[v], number
            self.merged[self.ids[u] << 32 | self.ids[v]] = number
        self.longest = max(map(len, self.ids))
        self.letters = _byte_letters()
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pieces = regex.compile(tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.id_bytes = {t: t.to_bytes(4, "little") for t in self.label}
        self.size = {i: len(t.removesuffix(self.end)) for i, t in self.label.items()}
        self.lifetime: dict[int, int] = {}
        self.table: dict[str, int] = {}
        self.words: dict[str, bytes] = {}


    def removed_at(self, p: int, t: int) -> int:
        """The number of the merge that takes the arc t from the state p;
        ``_ALWAYS`` if it stays, -1 if it never existed."""
        arc = p << 32 | t
        known = self.lifetime.get(arc)
        if known is None:
            _, v, made_p = self.merge_of.get(p, (0, 0, -1))
            u, _, made_t = self.merge_of.get(t, (0, 0, -1))
            if made_t > made_p:
                exists = self.removed_at(p, u) > made_t
            elif made_p > made_t:
                exists = self.removed_at(v, t) >= made_p
            else:
                exists = made_p < 0 or self.removed_at(v, u) >= made_p
            known = self.lifetime[arc] = self.merged.get(arc, _ALWAYS) if exists else -1
        return known

    def word_tokens(self, word: str) -> list[int]:
        """The tokens of one pre-split word."""
        text = word if word.isascii() and word.isprintable() else "".join([self.letters[b] for b in word.encode()])
        table, ids, lifetime = self.table, self.ids, self.lifetime
        beyond: dict[int, int] = {}

        def last(n: int, end: str = "") -> int:
            for size in range(1, min(n, self.longest) + 1):
                token = ids.get(text[n - size: n] + end)
                if token is not None:
                    if size == n:
                        return token
                    n_before = n - size
                    before = table[text[:n_before]] if n_before <= SHARED_LETTERS else beyond[n_before]
                    if (lifetime.get(before << 32 | token) or self.removed_at(before, token)) == _ALWAYS:
                        return token
            raise ValueError(f"no token ends {text[:n]!r}")

        known = min(len(text) - 1, SHARED_LETTERS)
        while known and text[:known] not in table:
            known -= 1
        for n in range(known + 1, len(text)):
            if n <= SHARED_LETTERS:
                table[text[:n]] = last(n)
            else:
                beyond[n] = last(n)
        out = [last(len(text), self.end)]
        n = len(text) - self.size[out[0]]
        while n:
            out.append(table[text[:n]] if n <= SHARED_LETTERS else beyond[n])
            n -= self.size[out[-1]]
        return out[::-1]

    def _new_word(self, word: str) -> bytes:
        pieces = self.pieces.findall(word)
        if pieces == [word]:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if len(self.table) > REMEMBERED:
                self.table.clear()
            out = b"".join([self.id_bytes[t] for t in self.word_tokens(word)])
        else:
            out = b"".join([self.words.get(p) or self._new_word(p) for p in pieces])
        self.words[word] = out
        return out

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        out = []
        for part in self.special_text.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
                continue
            # Lower-cased letter by letter: a sigma at a word's end stays a plain one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self.words.get
            out += [known(w) or self._new_word(w) for w in re.split(r"[ \n]+", part)]
        return b"".join(out)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The token ids of each text; a null text has none. Of what was remembered
        about words only little stays afterwards."""
        tokens = pa.array([self.encode(t.as_py() or "") for t in texts], pa.binary())
        for known in (self.words, self.table, self.lifetime):
            if len(known) > KEPT:
                known.clear()
        return tokens

    def decode(self, ids: bytes) -> str:
        """The labels of the tokens, separated by blanks."""
        return " ".join(map(self.label.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def compiled(definition: str) -> Tokenizer:
    """One tokenizer for each vocabulary and Python worker."""
    return Tokenizer(definition)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The text of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add the token ids of whole texts as little-endian 32-bit integers, the layout
    that training jobs map into memory. A null text has no tokens. An existing
    column ``out`` is replaced; all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return compiled(shared.value).encode_all(texts)

    return docs.withColumn(out, encode(F.col(text).cast("string")))


def with_decoded(docs: DataFrame, vocabulary: str, tokens: str = "tokens", out: str = "decoded") -> DataFrame:
    """Add the text of the token ids in ``tokens``; null ids give null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        tokenizer = compiled(shared.value)
        return pa.array([tokenizer.decode(i.as_py()) if i.is_valid else None for i in ids], pa.string())

    return docs.withColumn(out, decode(tokens))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and its decoded text,
    by which two tokenizers can be compared."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_decoded(with_tokens(docs, vocabulary), vocabulary).select(
        "doc_id", (F.length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
