"""Fill-in-the-middle training texts: cut a text in three and put the middle last.

Cuts fall between units: a run of ASCII letters is one unit, every other character is a
unit of its own.  Units are found eight bytes at a time.  The UTF-8 bytes of a whole
batch are read as 64-bit words; a few shifts and masks set one bit in each byte that ends
a unit.  The bits of each word are counted, a search over the running total finds the
word that holds a wanted unit's end, and dropping its lowest bits finds the byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.hashing import Texts

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_HIGH = np.uint64(0x8080808080808080)
_LOW7 = ~_HIGH
_CASE = np.uint64(0x2020202020202020)
_ONES = np.uint64(0x0101010101010101)


class Marks:
    """One bit per marked byte of a text buffer, with running counts per 64-bit word."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """Marked bytes before byte ``at``."""
        word, byte = at >> 3, (at & 7).astype(np.uint64)
        inside = np.append(self.words, np.uint64(0))[word] & ((np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1))
        return self.before[word] + np.bitwise_count(inside)

    def place(self, nth: np.ndarray) -> np.ndarray:
        """The byte that holds mark number ``nth``, counted from 1."""
        word = np.searchsorted(self.before, nth, side="left") - 1
        bits, rank = self.words[word], nth - self.before[word]
        for skip in range(1, 8):
            bits = np.where(rank > skip, bits & (bits - np.uint64(1)), bits)
        below = (bits & (~bits + np.uint64(1))) - np.uint64(1)
        return (word << 3) + (np.bitwise_count(below) >> 3)


def unit_ends(texts: Texts) -> tuple[Marks, Marks]:
    """Marks on the last byte of every unit, and on the first byte of every character."""
    size = len(texts.data)
    padded = np.zeros((size // 8 + 2) * 8, np.uint8)
    padded[:size] = texts.data
    words = padded.view("<u8")
    # A byte of a letter, its case dropped, stays below 128 when 5 is added and reaches it when 31 is.
    folded = (words | _CASE) & _LOW7
    letter = (folded + _ONES * np.uint64(31)) & ~(folded + _ONES * np.uint64(5)) & ~words & _HIGH
    inner = words & ~(words << np.uint64(1)) & _HIGH  # bytes 10xxxxxx continue a character

    def following(marks: np.ndarray) -> np.ndarray:
        return (marks >> np.uint64(8)) | (np.append(marks[1:], np.uint64(0)) << np.uint64(56))

    ends = _HIGH & ~following(inner) & ~(letter & following(letter))
    last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1  # a unit never runs into the next text
    ends.view(np.uint8)[last] = 0x80
    firsts = _HIGH & ~inner
    for marks in (ends, firsts):
        marks.view(np.uint8)[size:] = 0
    return Marks(ends), Marks(firsts)


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    batch = Texts.from_arrow(texts)
    ends, characters = unit_ends(batch)
    start, stop = batch.offsets[:-1], batch.offsets[1:]
    base = ends.count(start)
    units = ends.count(stop) - base
    draws = np.sort(np.stack([d.to_numpy(zero_copy_only=False) % (units + 1) for d in (first, second)]), axis=0)
    begin = characters.count(start)
    at = []
    for draw in draws:
        byte = np.where(draw > 0, ends.place(np.maximum(base + draw, 1)) + 1, start) if len(ends.words) and ends.before[-1] else start
        at.append(characters.count(byte) - begin)
    return pa.StructArray.from_arrays([pa.array(units), pa.array(at[0]), pa.array(at[1] - at[0])],
                                      names=["n", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """``id_col``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every row.

    ``percent`` % of the texts are cut at two random places between units.  The form is
    ``psm`` (prefix, suffix, middle) or, for ``suffix_first`` % of these, ``spm`` (suffix,
    prefix, middle).  Other texts, empty ones and those that already hold a mark stay
    ``plain``, with null lengths.  Null texts are empty.  All choices follow from ``seed``
    and the id, so repeated rows get equal results; a null id counts as the text "null".
    """
    arrow_cuts = F.arrow_udf(_cuts, "n long, prefix_chars long, middle_chars long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null"))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *draws)
    rows = rows.withColumn("cut", arrow_cuts("text", "draw_0", "draw_1"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("draw_2") % 100 >= percent)
    rows = rows.select("id", "text", "cut", F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    before, middle = F.col("cut.prefix_chars").cast("int"), F.col("cut.middle_chars").cast("int")
    prefix = F.substring("text", F.lit(1), before)
    inside = F.substring("text", before + 1, middle)
    suffix = F.substring("text", before + middle + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), inside))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), inside))
        .otherwise(F.col("text")))
    cut = F.col("form") != "plain"
    return rows.select(F.col("id").alias(id_col), "cut.n", "form", F.when(cut, F.col("cut.prefix_chars")).alias("prefix_chars"),
                       F.when(cut, F.col("cut.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text, rebuilt from an output and its form alone."""
    body = F.substring(output, F.lit(len(PREFIX) + 1), F.length(output))
    inner = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    first, rest = F.split_part(body, inner, F.lit(1)), F.split_part(body, inner, F.lit(2))
    second, middle = F.split_part(rest, F.lit(MIDDLE), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(2))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
