"""Byte-pair encoding and decoding with a pair occurrence index.

The vocabulary is a tokenizers JSON file whose words end in a suffix: text is normalised to NFC and lower
case, white space separates, and a word is a contraction, a run of letters, one digit or a run of other
signs. A merge list is applied to all new words of a partition at once: an index maps each pair that has a
rank to all its positions, ranks are taken in ascending order, every occurrence is merged in one step, and
only the pairs next to a merged position are looked up again. That equals merging word by word, since a
merge makes a token that only later merges use; a file for which this does not hold is refused.

White space separates words in any case. Texts are cut at it as arrays, and so are the different chunks into words
if they are Latin-1; only chunks with other signs or special tokens become Python strings. Each different word is
merged once, and its ids are copied to all its places at once. Two bounded caches keep the ids of recurring words and
the words of recurring chunks of the second kind.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.tables import extended, read_table
from touchline.llm.words import raw_bytes, split

VOCABULARY = "word_bpe_49k.json"
CACHED_CHUNKS = 100_000  # chunks beyond Latin-1 whose words a worker keeps, about 300 bytes each
CACHED_WORDS = 500_000  # words whose ids a worker keeps, about 40 bytes each
LONGEST_CACHED = 40  # characters of a chunk, bytes of a word; longer ones rarely recur
TEXTS_AT_ONCE = 2_500  # texts that are cut and encoded together

GAP, LETTER, DIGIT, SIGN = range(4)
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
GAPS = b"\t\n\x0b\x0c\r "
LETTERS = "ªµº" + "".join(map(chr, [*range(97, 123), *range(223, 247), *range(248, 256)]))  # of Latin-1, in lower case
KINDS = np.full(256, SIGN, np.uint8)  # of each Latin-1 sign in lower case
KINDS[list(LETTERS.encode("latin-1"))] = LETTER
KINDS[list("0123456789²³¹¼½¾".encode("latin-1"))] = DIGIT
KINDS[[*GAPS, 0x85, 0xA0]] = GAP


def latin_words(chunks: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of Latin-1 chunks in lower case, and the number of each word's chunk.

    A word is a contraction such as 's, a run of letters, one digit or a run of other signs.
    """
    raw, offsets = raw_bytes(chunks)
    raw = np.r_[raw, np.zeros(3, np.uint8)]  # room to look ahead
    raw[(raw >= 65) & (raw <= 90)] += 32
    kinds = KINDS[raw]
    two = np.flatnonzero(raw >= 0xC2)  # signs of two bytes
    second = raw[two + 1]
    second[(raw[two] == 0xC3) & (second < 0x9F) & (second != 0x97)] += 32  # À to Þ without ×
    raw[two + 1] = second
    kinds[two] = kinds[two + 1] = KINDS[second + np.where(raw[two] == 0xC3, 64, 0).astype(np.uint8)]
    first = np.zeros(len(raw), bool)
    first[offsets] = True
    starts = first | (kinds == DIGIT)
    starts[1:] |= kinds[1:] != kinds[:-1]
    starts[two + 1] = False
    quotes = np.flatnonzero(starts[:-3] & (raw[:-3] == 39))
    quotes = quotes[~first[quotes + 1]]
    a, b = raw[quotes + 1], raw[quotes + 2]
    short = np.isin(a, list(b"stmd"))
    long = (((a == 114) | (a == 118)) & (b == 101) | (a == 108) & (b == 108)) & ~first[quotes + 2]  # 're, 've, 'll
    starts[quotes[short | long] + 1] = False
    behind = np.r_[quotes[short] + 2, quotes[long] + 3]
    starts[behind[kinds[behind] == LETTER]] = True
    inside = kinds[:-3] != GAP
    starts = np.flatnonzero(starts[:-3] & inside)
    places = np.r_[0, np.cumsum(inside, dtype=np.int32)][np.r_[starts, len(inside)]].astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(raw[:-3][inside]))
    return words, np.searchsorted(offsets[1:], starts, "right")


def joined(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words with a line feed behind each, and the places of the line feeds."""
    raw, offsets = raw_bytes(words)
    return np.insert(raw, offsets[1:], 10), offsets[1:] + np.arange(len(words))


def picked(values: np.ndarray, bounds: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some of the lists that lie one after the other in `values`, joined again, with their new bounds."""
    counts = np.diff(bounds)[lists]
    ends = np.r_[0, np.cumsum(counts)]
    return values[np.repeat(bounds[lists] - ends[:-1], counts) + np.arange(ends[-1])], ends


class ChunkEncoder:
    """Encodes texts chunk by chunk; white space separates tokens, so each chunk has the same ids in every text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        self.signs = {b: chr(b) for b in shown}
        self.signs |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in self.signs)}
        self.bytes = {sign: b for b, sign in self.signs.items()}
        self.library = Tokenizer.from_file(path)
        self.normal, self.split = self.library.normalizer.normalize_str, self.library.pre_tokenizer.pre_tokenize_str
        self.chunks: dict[str, list[str]] = {}
        self.words = pa.array(self.special, pa.string())  # no other word looks like a special token
        self.ids, self.bounds = np.array([*self.special.values()], "<u4"), np.arange(len(self.special) + 1)

    def merge_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the end of each word."""
        raise NotImplementedError

    def _words(self, chunk: str) -> list[str]:
        """The words and special tokens of any chunk; the library knows all letters and spaces."""
        found = []
        for part in self.cut.split(chunk) if self.cut else [chunk]:
            if part in self.special:
                found.append(part)
            elif part:
                words = (w for p in SPACE.split(part) if p for w, _ in self.split(self.normal(p)))
                found += [bytes(map(self.bytes.__getitem__, w)).decode() for w in words]
        return found

    def _all_words(self, chunks: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The words of all chunks in order, and where each chunk begins, with the end of the last one."""
        other = pc.match_substring_regex(chunks, "[^\\x{00}-\\x{FF}]")
        for token in self.special:
            other = pc.or_(other, pc.match_substring(chunks, token))
        words, owners = latin_words(chunks.filter(pc.invert(other)))
        other = other.to_numpy(zero_copy_only=False)
        if other.any():
            known, rare = self.chunks, chunks.filter(pa.array(other)).to_pylist()
            plans = [known[c] if c in known else self._words(c) for c in rare]
            if len(known) + len(rare) > CACHED_CHUNKS:  # chunks that recur stay
                known = {c: known[c] for c in rare if c in known}
            self.chunks = known | {c: p for c, p in zip(rare, plans, strict=True) if len(c) <= LONGEST_CACHED}
            words = pa.concat_arrays([words, pa.array(chain.from_iterable(plans), pa.string())])
            owners = np.r_[np.flatnonzero(~other)[owners], np.repeat(np.flatnonzero(other), [len(p) for p in plans])]
            order = np.argsort(owners, kind="stable")
            words, owners = words.take(pa.array(order)), owners[order]
        return words, np.searchsorted(owners, np.arange(len(chunks) + 1))

    def _learn(self, words: pa.StringArray) -> np.ndarray:
        """The place of each of these different words among the known ones. New words are merged and added."""
        places = pc.index_in(words, value_set=self.words)
        new = words.filter(places.is_null())
        places = pc.fill_null(places, -1).to_numpy().astype(np.int64)
        if len(new):
            places[places < 0] = len(self.words) + np.arange(len(new))
            ids, ends = self.merge_words(new)
            self.words = pa.concat_arrays([self.words, new])
            self.ids, self.bounds = np.r_[self.ids, ids], np.r_[self.bounds, self.bounds[-1] + ends]
        return places

    def _forget(self, used: np.ndarray) -> None:
        """Drop long words, and if there are too many words, all that are not at the places `used`."""
        kept = pc.less_equal(pc.binary_length(self.words), LONGEST_CACHED).to_numpy(zero_copy_only=False).copy()
        if len(self.words) > CACHED_WORDS:
            kept &= np.bincount(used, minlength=len(kept)) > 0
        kept[: len(self.special)] = True
        if not kept.all():
            self.words = self.words.filter(pa.array(kept))
            self.ids, self.bounds = picked(self.ids, self.bounds, np.flatnonzero(kept))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text begins, with the end of the last one."""
        found = split(texts, GAPS, lower=False)
        chunks = found.words.dictionary_encode()
        words, bounds = self._all_words(chunks.dictionary)
        words = words.dictionary_encode()
        places = self._learn(words.dictionary)
        ids, ends = picked(self.ids, self.bounds, places[words.indices.to_numpy()])
        ids, ends = picked(ids, ends[bounds], chunks.indices.to_numpy())
        self._forget(places)
        return ids, ends[np.searchsorted(found.text, np.arange(len(texts) + 1))]

    def packed(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        ids, bounds = self.encode(texts)
        raw, bounds = ids.tobytes(), (4 * bounds).tolist()
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


class PairIndexBpe(ChunkEncoder):
    def __init__(self, path: str) -> None:
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocabulary: dict[str, int] = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in [*vocabulary.items(), *self.special.items()]:
            self.tokens[i] = token
        self.left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        self.right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        made = {token: rank for rank, token in enumerate(self.merged.tolist())}
        parts = np.stack([self.left, self.right], 1).tolist()
        if len(made) < len(merges) or any(made.get(x, -1) >= rank for rank, pair in enumerate(parts) for x in pair):
            raise ValueError(f"{path}: a merge uses a token that a later merge makes, or two merges make the same one")
        keys = self.left * len(self.tokens) + self.right
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.inside = np.array([vocabulary[self.signs[b]] for b in range(256)], np.int64)
        self.last = np.array([vocabulary[self.signs[b] + suffix] for b in range(256)], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 for pairs that never merge."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.by_key[at], -1)

    def merge_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the end of each word."""
        raw, ends = joined(words)  # one place between words separates them
        symbols = self.inside[raw].astype(np.int32)
        symbols[ends - 1] = self.last[raw[ends - 1]]
        symbols[ends] = -1
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Index the pairs that begin at `places`."""
            ranks = self._ranks(symbols[places], symbols[after[places]])
            known = ranks >= 0
            ranks, places = ranks[known], places[known]
            if len(ranks):
                order = np.argsort(ranks, kind="stable")
                ranks, places = ranks[order], places[order]
                cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
                for rank, part in zip(ranks[[0, *cuts]].tolist(), np.split(places, cuts), strict=True):
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(active, rank)
                    index[rank].append(part)

        add(np.arange(len(symbols) - 1, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            parts = index.pop(rank)
            places = np.sort(np.concatenate(parts))
            places = places[np.r_[True, places[1:] != places[:-1]]]  # two merges side by side index the pair between twice
            a, b = self.left[rank], self.right[rank]
            places = places[symbols[places] == a]
            places = places[symbols[after[places]] == b]
            if a == b and len(places) > 1:  # of overlapping occurrences every second one stays
                first = np.r_[True, after[places[:-1]] != places[1:]]
                run = np.flatnonzero(first)[np.cumsum(first) - 1]
                places = places[(np.arange(len(places)) - run) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            symbols[places] = self.merged[rank]
            symbols[gone] = -2
            after[places] = after[gone]
            before[after[places]] = places
            left = before[places]
            add(np.concatenate([left[left >= 0], places]))
        kept = symbols >= 0
        return symbols[kept].astype("<u4"), np.cumsum(kept)[ends]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, separated by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def codec(path: str) -> PairIndexBpe:
    """One codec per Python worker, whose cache serves all its tasks."""
    return PairIndexBpe(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(docs: DataFrame, path: str, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """`docs` with its token ids in column `token_ids` and, if asked for, their decoding in `decoded`.

    `token_ids` packs the ids as little-endian unsigned 32-bit integers, four bytes each. A null text counts as
    empty and has no ids. Columns of these names are replaced; every row stays, repeated ones too.
    """
    docs = docs.drop("token_ids", "decoded")
    names = docs.columns
    schema = extended(docs.schema, token_ids="binary", **({"decoded": "string"} if decoded else {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = bpe.packed(part.column(names.index(text_column)))
                columns, header = [*part.columns, pa.array(ids, pa.binary())], [*names, "token_ids"]
                if decoded:
                    columns.append(pa.array([bpe.decode(x) for x in ids], pa.string()))
                    header.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names=header)

    return docs.mapInArrow(run, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode(docs, vocabulary_path(), decoded=True)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
