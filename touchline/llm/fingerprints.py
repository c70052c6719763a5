"""Document fingerprints: a Merkle tree over sections, paragraphs and pieces of text, in DataFrame functions only.

A paragraph ends at a line break and a section is eight paragraphs. A piece ends behind a word whose hash says so,
every eighth on average, so words put in or taken out change the pieces around them only. A section's hash covers its paragraphs' hashes and the root covers the sections', so equal
roots mean equal texts, and where roots differ, the sections and paragraphs that differ locate the edit.
The pieces tell how much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, successors

SECTION = 8  # paragraphs
WORDS_PER_PIECE = 8
# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: no spaces between words
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
WORD = rf"(?:[^\s{UNSPACED}]++|[{UNSPACED}])\s*+|\s++"  # a letter of such scripts counts as a word


def pieces(text: Column) -> Column:
    """32-bit hashes of a text's pieces, each once."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    marked = F.transform(words, lambda w: F.when(F.pmod(F.hash(w), F.lit(WORDS_PER_PIECE)) == 0, F.concat(w, F.lit("\0"))).otherwise(w))
    cut = F.split(F.array_join(marked, ""), "\0")
    return F.array_distinct(F.transform(F.filter(cut, lambda p: p != ""), lambda p: F.hash(p)))


def paragraphs(text: Column) -> Column:
    """Hashes of a text's paragraphs, in order."""
    return F.transform(F.split(text, "\n"), lambda p: F.md5(p.cast("binary")))


def sections(hashes: Column) -> Column:
    """Hashes of a text's sections, in order, from those of its paragraphs."""
    numbers = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / SECTION).cast("int"))
    return F.transform(numbers, lambda i: F.md5(F.array_join(F.slice(hashes, i * SECTION + 1, SECTION), "").cast("binary")))


def _short(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.substring(h, 1, 8)), "")


def with_fingerprint(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """`docs` with columns `fingerprint` and `pieces`, their names after `prefix`.

    A fingerprint is root:sections:paragraphs:pieces in hexadecimal, eight signs for each node below the root.
    A null text counts as empty. Every row keeps its place; equal texts have equal fingerprints.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    marks = F.array_join(F.transform(f"{prefix}pieces", lambda p: F.substring(F.lpad(F.hex(p), 16, "0"), 9, 8)), "")
    return (
        docs.withColumns({"_paragraphs": paragraphs(whole), f"{prefix}pieces": pieces(whole)})
        .withColumn("_sections", sections(F.col("_paragraphs")))
        .withColumn(
            f"{prefix}fingerprint",
            F.concat_ws(
                ":",
                F.sha2(F.array_join("_sections", "").cast("binary"), 256),
                _short(F.col("_sections")),
                _short(F.col("_paragraphs")),
                marks,
            ),
        )
        .drop("_paragraphs", "_sections")
    )


def likeness(a: Column, b: Column) -> Column:
    """What two texts have in common, from 0 to 1: shared pieces over the mean number of pieces."""
    shared = 2 * F.size(F.array_intersect(a, b)) / F.nullif(F.size(a) + F.size(b), F.lit(0))
    return F.coalesce(shared, F.lit(1.0))  # two texts without a piece are both empty


def differing_paragraphs(a: Column, b: Column) -> Column:
    """Places (from 0) of paragraphs that differ between two fingerprints, over the longer text."""

    def cut(fingerprint: Column) -> Column:
        return F.regexp_extract_all(F.split_part(fingerprint, F.lit(":"), F.lit(3)), F.lit("(.{8})"), F.lit(1))

    both = F.arrays_zip(cut(a).alias("a"), cut(b).alias("b"))
    places = F.transform(both, lambda pair, i: F.when(pair["a"].eqNullSafe(pair["b"]), F.lit(None)).otherwise(i))
    return F.array_compact(places)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document's fingerprint is from that of an edited copy and from the next document's.

    The edit replaces the last quarter of a document by the beginning of the next one, by doc_id; the
    last document is followed by the first.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = docs.select("doc_id", F.floor(F.length("text") / 4).cast("int").alias("taken"))
    steps = successors(docs, "doc_id").join(quarter, "doc_id")
    steps = steps.select(F.col("doc_id").alias("before_id"), "next_id", "taken")
    # Both joins take the same columns by the same key, so the texts are shuffled once.
    following = docs.join(steps.hint("merge"), docs["doc_id"] == steps["next_id"]).select(
        "before_id", F.expr("substring(text, 1, taken)").alias("inserted"), pieces(F.col("text")).alias("next_pieces")
    )
    edited = docs.join(following.hint("merge"), docs["doc_id"] == following["before_id"]).withColumn(
        "edited", F.expr("concat(substring(text, 1, length(text) - cast(floor(length(text) / 4) as int)), inserted)")
    )
    return with_fingerprint(with_fingerprint(edited), "edited", "edited_").select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("pieces"), F.col("edited_pieces")).alias("near_edited"),
        likeness(F.col("pieces"), F.col("next_pieces")).alias("near_next"),
    )
