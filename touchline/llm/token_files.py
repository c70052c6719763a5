"""Token files: one Parquet row per document with its ids as a list column.

Rows lie in ascending doc_id order. Ids are dictionary-encoded (two bytes each or less), identifiers and
counts are delta-encoded, and row groups and pages are small enough for the page index to find a few
documents without reading their neighbours. A reader that selects `doc_id` and `n_tokens` never touches ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from touchline.llm.bpe import TEXTS_AT_ONCE, ChunkEncoder, joined, vocabulary_path
from touchline.llm.tables import read_table, running_start, shared_folder

END = 1  # id that ends a document
WORDS_AT_ONCE = 20_000  # new words that the library gets in one call
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding for integers without a dictionary
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}


class LibraryEncoder(ChunkEncoder):
    """Ids from the model of the tokenizers library, which gets many new words in one call."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.merger = Tokenizer(self.library.model)
        self.merger.pre_tokenizer = CharDelimiterSplit("\n")
        self.shown = {b: sign for b, sign in self.signs.items() if b != 10}
        suffix, vocabulary = self.library.model.end_of_word_suffix, self.library.get_vocab(with_added_tokens=False)
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def merge_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and the end of each word, whose last token has the suffix."""
        found = []
        for start in range(0, len(words), WORDS_AT_ONCE):
            text = joined(words.slice(start, WORDS_AT_ONCE))[0].tobytes().decode("latin-1").translate(self.shown)
            found += [np.array(x.ids, "<u4") for x in self.merger.encode_batch_fast([text], add_special_tokens=False)]
        ids = np.concatenate(found)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the vocabulary has no tokens for some bytes at the end of a word")
        return ids, ends


@lru_cache(maxsize=1)
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end: int = END) -> None:
    """Encode `docs` (doc_id, text) into token files: doc_id, n_tokens, token_ids with the end id.

    A null text counts as empty and has the end id alone. Every row is written, repeated ones side by side and
    those without an identifier first. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids, bounds = encoder.encode(part.column(1))
                ids = np.insert(ids, bounds[1:], end).astype("<i4")
                bounds = bounds + np.arange(len(bounds))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(bounds), pa.int64()), lists], names=["doc_id", "n_tokens", "token_ids"]
                )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "doc_id long, n_tokens long, token_ids array<int>").write.options(**LAYOUT).parquet(folder)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(1)
        values, offsets = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.int64())], names=["doc_id", "ids_crc32"])


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document of some token files begins: doc_id, start, n_tokens, ids_crc32."""
    files = spark.read.parquet(folder)
    counts = files.select("doc_id", "n_tokens")
    starts = running_start(counts, "doc_id", "n_tokens")
    sums = files.select("doc_id", "token_ids").mapInArrow(_checksums, "doc_id long, ids_crc32 long")
    return starts.join(sums, "doc_id").select("doc_id", F.col("start").cast("long").alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to token files and read their index back."""
    files = shared_folder(spark)
    write_token_files(read_table(spark, folder, "documents"), files, vocabulary_path())
    return token_index(spark, files)
