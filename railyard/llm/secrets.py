"""Secrets in texts: known forms by pattern, unknown ones by how little they compress.

Known forms are assigned passwords and keys, access key ids and long hexadecimal
strings.  Other candidates are long strings close after a sensitive word.  Each is
compressed together with the text around it, by a compressor primed with common
identifiers.  The bytes that the candidate adds say how new it is: names and
ordinary values are cheap, random keys cost almost their full length.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE = re.compile(r"(?ai:passw|passwd|pwd|secret|token|key|auth|bearer|credential|private|signature|session)")
#: Least length of an unknown secret, and how far behind a sensitive word it may start.
LEAST, REACH = 16, 40
_LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST},}}")
#: Texts without any of these hold no span; the search is linear and runs outside Python.
_ANY = r"(?i)AKIA|[0-9a-f]{24}|passw|pwd|secret|token|key|auth|bearer|credential|private|signature|session"
#: Names and stand-in values that are common in code and settings.
IDENTIFIERS = (
    "access_key_id secret_access_key client_secret client_id private_key public_key api_key apikey auth_token "
    "refresh_token access_token session_id authorization bearer basic username password passwd credentials "
    "signature certificate configuration environment production development localhost example placeholder "
    "changeme your_api_key_here undefined function return import default string integer boolean "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 1234567890 00000000000000000000 xxxxxxxxxxxxxxxxxxxx"
)


def find_spans(text: str, novelty: "Novelty") -> list[tuple[int, int, str, int]]:
    """``(start, kind number, kind, end)`` of every secret, sorted; places count code points."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    taken = _joined((s, e) for s, _, e in spans)
    ends = [e for _, e in taken]
    seen = 0
    for word in _SENSITIVE.finditer(text):
        # A candidate starts at most REACH characters after the sensitive word, so its first ones are found near by.
        near = word.end() + REACH
        while (at := max(word.end(), seen)) <= near and (first := _LONG.search(text, at, near + LEAST)):
            m = _LONG.match(text, first.start())
            seen = m.end()
            mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
            after = bisect_right(ends, m.start())
            free = after == len(taken) or taken[after][0] >= m.end()
            if mixed and free and novelty.is_new(text, m.start(), m.end()):
                spans.append((m.start(), 3, m.end()))
    return [(s, k, KINDS[k], e) for s, k, e in sorted(spans)]


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


class Novelty:
    """Compressed bytes that a string adds to its surroundings."""

    def __init__(self, identifiers: str = IDENTIFIERS, around: int = 300, least: float = 0.7) -> None:
        primer = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=6, dict_data=primer, write_content_size=False)
        self.around, self.least = around, least

    def added_bytes(self, text: str, start: int, end: int) -> int:
        before = text[max(0, start - self.around) : start] + text[end : end + self.around]
        size = [len(self.compressor.compress(x.encode("utf-8", "replace"))) for x in (before, before + text[start:end])]
        return size[1] - size[0]

    def is_new(self, text: str, start: int, end: int) -> bool:
        return self.added_bytes(text, start, end) >= self.least * (end - start)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` (start, kind_no, kind, end; sorted) of every row; null texts have none."""
    kind = docs.schema[id_col].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind_no", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, spans in _scanned(batches, "text"):
            found = [[{"start": s, "kind_no": k, "kind": name, "end": e} for s, k, name, e in spans.get(i, ())] for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, span)], names=["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {kind}, spans array<struct<start: long, kind_no: int, kind: string, end: long>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", by: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``by``, overlapping ones together; null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, spans in _scanned(batches, text_col):
            texts = batch.column(text_col)
            changed = pa.array([i in spans for i in range(batch.num_rows)])
            clean = [replace_spans(texts[i].as_py(), [(s, e) for s, _, _, e in found], by) for i, found in spans.items()]
            yield batch.set_column(batch.schema.get_field_index(text_col), batch.schema.field(text_col),
                                   pc.replace_with_mask(texts, changed, pa.array(clean, texts.type)))

    return docs.mapInArrow(run, docs.schema)


def _scanned(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, dict[int, list]]]:
    """Each batch with the spans of its rows that have any."""
    novelty = Novelty()
    for batch in batches:
        texts = batch.column(column)
        hits = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False)).to_pylist()
        found = {i: find_spans(texts[i].as_py(), novelty) for i in hits}
        yield batch, {i: spans for i, spans in found.items() if spans}


def replace_spans(text: str, spans: list[tuple[int, int]], by: str) -> str:
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], by]
        at = max(at, end)
    return "".join([*out, text[at:]])
