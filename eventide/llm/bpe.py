"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

The encoder walks a trie of the distinct words of a batch.  The last token of
a prefix's encoding depends on that prefix alone, so a word needs only one
remembered token per prefix and words that begin alike share that work.  The
words are visited in sorted order, which is the trie's depth-first order; the
current path is one stack.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.columns import per_text

WORD_END = "</w>"
VOCABULARY_FILE = "word_bpe_49k.json"
#: Bytes of encodings that a task remembers, about; words not seen for long are forgotten first.
REMEMBERED_BYTES = 128 << 20
#: Bytes that a remembered word takes beside its texts.
_WORD_BYTES = 400
_SPACE = r"\t-\r \x85\xa0  -     　"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACE}\p{{L}}\p{{N}}]+")
_SPACES = regex.compile(f"[{_SPACE}]+")
_CONTROLS = regex.compile(r"[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    # The printable letter that stands for each byte in the vocabulary: printable
    # Latin-1 bytes stand for themselves, the others follow from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_LETTERS = _byte_letters()


class WordEncoder:
    """Encodes words by last tokens of prefixes, and decodes ids."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merge_rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (self.ids[left], self.ids[right])
            self.merge_rank[pair] = rank
            parts.setdefault(self.ids[left + right], (*pair, rank))
        self._parts = parts
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._stay_apart: dict[tuple[int, int], bool] = {}
        # Lengths of the tokens that end in the same three letters, longest first.
        tails: dict[str, set[int]] = {}
        for token in self.ids:
            body = token.removesuffix(WORD_END) or token
            tails.setdefault(body[-3:] + token[len(body) :], {1, 2}).add(len(body))
        self._lengths = {tail: tuple(sorted(lengths, reverse=True)) for tail, lengths in tails.items()}
        cut = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self._special_cut = regex.compile(f"({cut})") if cut else None
        #: Number of tokens, ids and decoded text of what white space separates, and of the words in it.
        self.known: dict[str, tuple[int, str, str]] = {}
        self._older: dict[str, tuple[int, str, str]] = {}
        self._held = 0

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        # The tokens that stand at one edge while `token` is being built, each
        # with the rank of the merge that takes it up.
        out = self._edges.get((token, side))
        if out is None:
            out = self._edges[token, side] = [(token, float("inf"))]
            while token in self._parts:
                until = self._parts[token][2]
                token = self._parts[token][side]
                out.append((token, until))
        return out

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' text gives back these two tokens."""
        key = (left, right)
        known = self._stay_apart.get(key)
        if known is None:
            known = True
            rights = self._edge(right, 0)
            for a, a_until in self._edge(left, 1):
                for b, b_until in rights:
                    rank = self.merge_rank.get((a, b))
                    # Equal ranks mean equal pairs, of which the left one merges first.
                    if rank is not None and rank < a_until and rank <= b_until:
                        known = False
            self._stay_apart[key] = known
        return known

    def _last_token(self, letters: str, end: int, suffix: str, last: list[int]) -> tuple[int, int]:
        """The token that ends the first `end` letters' encoding, and its length."""
        ids, apart = self.ids, self._stay_apart
        for n in self._lengths.get(letters[end - 3 if end > 3 else 0 : end] + suffix, (2, 1)):
            if n <= end:
                token = ids.get(letters[end - n : end] + suffix)
                if token is not None:
                    if n == end:
                        return token, n
                    before = last[end - n]
                    known = apart.get((before, token))
                    if self.stay_apart(before, token) if known is None else known:
                        return token, n
        raise ValueError(f"no token ends {letters[:end]!r}")

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of each word, from one depth-first walk over their trie."""
        spelled = sorted([(w if w.isalpha() and w.isascii() else "".join(map(_LETTERS.__getitem__, w.encode())), w) for w in words])
        last_token = self._last_token
        out, path, last, size = {}, "", [-1], [0]
        for letters, word in spelled:
            shared, most = 0, min(len(path), len(letters) - 1)
            while shared < most and path[shared] == letters[shared]:
                shared += 1
            del last[shared + 1 :], size[shared + 1 :]
            for end in range(shared + 1, len(letters)):
                token, n = last_token(letters, end, "", last)
                last.append(token)
                size.append(n)
            path = letters[:-1]
            token, n = last_token(letters, len(letters), WORD_END, last)
            found, at = [token], len(letters) - n
            while at:
                found.append(last[at])
                at -= size[at]
            out[word] = found[::-1]
        return out

    def tokens_of(self, text: str) -> list[str]:
        """A text cut at white space, with special tokens whole; no encoding crosses the cuts."""
        if self._special_cut and "<" in text and self._special_cut.search(text):
            return [t for part in self._special_cut.split(text) for t in ([part] if part in self.special else self.tokens_of(part))]
        # str.split also cuts at four control characters that are no white space here.
        return _SPACES.split(text) if _CONTROLS.search(text) else text.split()

    def _pieces(self, token: str) -> list[str]:
        if not token.isascii():
            # Lower-casing is per character: no special form of sigma at a word's end.
            token = unicodedata.normalize("NFC", token).replace("Σ", "σ")
        token = token.lower()
        return [token] if token.isalpha() else _PIECES.findall(token)

    def _recall(self, words: set[str]) -> set[str]:
        """Those of `words` that nothing is known of; older ones become recent again."""
        unknown = words.difference(self.known)
        again = unknown & self._older.keys()
        self._keep({word: self._older.pop(word) for word in again})
        return unknown - again

    def _keep(self, found: dict[str, tuple[int, str, str]]) -> None:
        self.known.update(found)
        self._held += sum([_WORD_BYTES + 2 * len(w) + len(k[1]) + len(k[2]) for w, k in found.items()])

    def learn(self, texts: list[list[str]]) -> None:
        """Remember the encoding of everything in a batch of cut texts."""
        if self._held > REMEMBERED_BYTES // 2:
            # What is still in use comes back from the older half, the rest goes with the next change.
            self._older, self.known, self._held = self.known, {}, 0
        new = self._recall(set().union(*texts))
        special = new & self.special.keys()
        self._keep({token: (1, str(self.special[token]), token) for token in special})
        cut = {token: self._pieces(token) for token in new - special}
        words = self.encode_words(self._recall(set().union(*cut.values())))
        self._keep({word: (len(ids), " ".join(map(str, ids)), self.decode(ids)) for word, ids in words.items()})
        joined = {}
        for token, pieces in cut.items():
            if pieces != [token]:
                parts = [self.known[p] for p in pieces]
                joined[token] = parts[0] if len(parts) == 1 else (
                    sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts]))
        self._keep(joined)

    def encode(self, text: str) -> list[int]:
        tokens = self.tokens_of(text)
        self.learn([tokens])
        return [int(i) for t in tokens for i in self.known[t][1].split()]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary names no decoder, so the token texts are joined by spaces."""
        return " ".join([self.tokens[i] for i in ids])


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_json: str, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), outputs: tuple[str, ...] = ("token_ids", "decoded")) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the `keep` columns, `n_tokens`, and of `outputs`: `token_ids`
    (array of ids), `decoded` (text), `ids_sha256` and `decoded_sha256` (lowercase
    hex digests of the ids in decimal, joined by one space, and of the decoded text).
    A null or empty text has no tokens and decodes to the empty text.  Repeated
    rows are encoded each.  The vocabulary is broadcast; its size is that of the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    encoders: list[WordEncoder] = []  # each task gets its own copy of this list, so the encoder goes with the task

    def encode(texts: pa.Array) -> Iterator[dict[str, list]]:
        if not encoders:
            encoders.append(WordEncoder(shared.value))
        encoder = encoders[0]
        cut = [encoder.tokens_of(t) if t else [] for t in texts.to_pylist()]
        encoder.learn(cut)
        out: dict[str, list] = {"n_tokens": []} | {name: [] for name in outputs}
        for tokens in cut:
            # What normalises to nothing has no tokens and must not add a space.
            known = [k for k in map(encoder.known.__getitem__, tokens) if k[0]]
            out["n_tokens"].append(sum([k[0] for k in known]))
            ids, decoded = " ".join([k[1] for k in known]), " ".join([k[2] for k in known])
            for name in outputs:
                out[name].append(
                    np.array(ids.split(), dtype=np.int32) if name == "token_ids"
                    else decoded if name == "decoded"
                    else hashlib.sha256((ids if name == "ids_sha256" else decoded).encode()).hexdigest()
                )
        return out

    types = {"token_ids": "array<int>"}
    schema = {"n_tokens": "bigint"} | {name: types.get(name, "string") for name in outputs}
    return per_text(docs, encode, schema, text_column, keep)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(docs, read_vocabulary(), outputs=("ids_sha256", "decoded_sha256"))
