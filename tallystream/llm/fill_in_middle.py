"""Documents rewritten so that a model learns to fill in a missing middle.

A text is cut at two line borders into prefix, middle and suffix.  The parts are marked with sentinels
and the middle is moved to the end, in one of two orders:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

Both come from the text as it stands.  The sentinels are inserted at the cuts, and then two neighbouring
blocks change places within the same buffer: reversing each block and then both together rotates them without a
second copy.  The same rotation with the lengths exchanged undoes it, so a text can be restored exactly.

The cuts, and which texts are rewritten and how, depend on the seed and the document's id alone, so
a rerun gives the same output.

Defined cases: a null text counts as empty.  Texts that are empty or hold a sentinel stay as they are,
with form ``plain``.  A null id counts as the empty text.  Rows that share an id are cut by the same numbers.
Cuts are at line feeds only, wherever they are in the text, and a part may be empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.llm.staging import corpus_table, utf8

SEED = 7
#: Of a hundred texts, how many are rewritten, and how many of those put the suffix first.
REWRITTEN_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Rows whose texts a task holds at a time.
ROWS = 500

RESULT = "struct<form: string, units: bigint, prefix_chars: bigint, middle_chars: bigint, output: binary>"


def rotate(buffer: np.ndarray, start: int, border: int, end: int) -> None:
    """Exchange the neighbouring blocks ``start:border`` and ``border:end`` in place."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def unit_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") or not text else np.append(ends, len(text))


def chars(text: bytes) -> int:
    """Code points of a UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def draws(seed: int, doc_id: int | str | None) -> list[int]:
    """The four numbers that decide a document's cuts, whether it is rewritten and in which order."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def exchanged(text: bytes, first: int, second: int, form: str) -> bytes:
    """Move the part of a text between two cuts to its end, with sentinels."""
    out = bytearray(text)
    out[second:second] = SUFFIX
    out[first:first] = MIDDLE
    out[0:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(np.frombuffer(out, np.uint8), middle if form == "psm" else 0, suffix, len(out))
    return bytes(out)


def restored(output: bytes, form: str) -> bytes:
    """The text that :func:`exchanged` was given."""
    if form == "plain":
        return output
    out = bytearray(output)
    # The suffix block lies before the block that the rotation brought behind it.
    start, border = (out.find(SUFFIX), out.find(MIDDLE)) if form == "psm" else (0, out.find(PREFIX))
    rotate(np.frombuffer(out, np.uint8), start, border, len(out))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = out.find(mark)
        del out[at : at + len(mark)]
    return bytes(out)


def with_middle_last(
    docs: DataFrame,
    seed: int = SEED,
    rewritten_percent: int = REWRITTEN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    result_column: str = "fim",
) -> DataFrame:
    """The documents with a column ``fim``, which replaces any of that name.

    It holds ``form``, ``units`` (lines), ``prefix_chars`` and ``middle_chars`` (null if plain), and
    ``output``, the rewritten text in UTF-8.
    """

    def rewrite(doc_id: str | None, text: bytes) -> tuple:
        ends = unit_ends(text)
        one, two, chance, order = draws(seed, doc_id)
        if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or chance % 100 >= rewritten_percent:
            return "plain", len(ends), None, None, text
        low, high = sorted((one % (len(ends) + 1), two % (len(ends) + 1)))
        first, second = int(ends[low - 1]) if low else 0, int(ends[high - 1]) if high else 0
        form = "spm" if order % 100 < suffix_first_percent else "psm"
        return form, len(ends), chars(text[:first]), chars(text[first:second]), exchanged(text, first, second, form)

    @F.arrow_udf(RESULT)
    def rewritten(ids: pa.Array, texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), ROWS):
            some = zip(ids.slice(at, ROWS).to_pylist(), texts.slice(at, ROWS).to_pylist())
            columns = list(zip(*(rewrite(doc_id, text) for doc_id, text in some)))
            parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    kind = pa.struct(
        [("form", pa.string()), ("units", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())]
    )
    return docs.withColumn(result_column, rewritten(F.col(id_column).cast("string"), utf8(text_column)))


@F.arrow_udf(T.BinaryType())
def original_text(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The text in UTF-8 that an ``output`` of the given ``form`` was made from."""
    parts = [
        pa.array(map(restored, outputs.slice(at, ROWS).to_pylist(), forms.slice(at, ROWS).to_pylist()), pa.binary())
        for at in range(0, len(outputs), ROWS)
    ]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def rewrite_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's form, parts, and checksums of the rewritten and of the restored text."""
    docs = with_middle_last(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("fim.units").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(original_text("fim.output", "fim.form"), 256).alias("restored_sha256"),
    )
