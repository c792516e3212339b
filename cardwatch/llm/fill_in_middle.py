"""Fill-in-the-middle examples: each text is cut into three parts at line ends, and the parts change places.

A model that reads left to right so learns to fill a gap between what stands before and after it.
Texts are handled as one array of bytes for many at once. A difference array holds, where a part
begins, by how much its shift differs from that of the part before; its running sum is the shift of
every byte, and one scatter builds all outputs. Going back, the marks in the outputs give the parts,
and a gather by the inverse shifts restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = FORMS = ("plain", "psm", "spm")
SLICE_BYTES = 1 << 22


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, one text after another, and where each begins (one more entry than texts)."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, first, data = texts.buffers()
    first = np.frombuffer(first, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[first[0]:first[-1]], first - first[0]


def texts_of(data: np.ndarray, first: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """The inverse of :func:`text_bytes`; texts marked as missing become null."""
    out = pa.Array.from_buffers(pa.large_string(), len(first) - 1,
                                [None, pa.py_buffer(first.astype(np.int64)), pa.py_buffer(data)])
    return out if missing is None else pc.if_else(pa.array(~missing), out, None)


def runs(first: np.ndarray) -> Iterator[slice]:
    """Runs of whole texts of about SLICE_BYTES, to bound memory."""
    begin = 0
    while begin < len(first) - 1:
        end = max(begin + 1, int(np.searchsorted(first, first[begin] + SLICE_BYTES, side="right")) - 1)
        yield slice(begin, end)
        begin = end


def shifts(size: int, start: np.ndarray, to: np.ndarray) -> np.ndarray:
    """How far each of `size` bytes moves, when the part that begins at start[i] goes to to[i].

    Parts follow one another without gaps; empty ones may share their start with the next.
    """
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, start, np.diff(to - start, prepend=0))
    return np.cumsum(change[:-1])


def marks(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks begin, and in which text each lies."""
    at = np.flatnonzero(data[:-2] == PREFIX[0])
    at = at[(data[at + 2] == PREFIX[2]) & np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    owner = np.searchsorted(first, at, side="right") - 1
    whole = at + MARK <= first[owner + 1]
    return at[whole], owner[whole]


def _line_cut(first: np.ndarray, line_ends: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The position after so many lines of each text."""
    before = np.searchsorted(line_ends, first)
    ends = np.append(line_ends + 1, first[-1])
    at = ends[np.minimum(before[:-1] + np.maximum(units, 1) - 1, len(ends) - 1)]
    return np.where(units == 0, first[:-1], np.minimum(at, first[1:]))


def rearrange(data: np.ndarray, first: np.ndarray, draws: np.ndarray, rate: int, suffix_first: int) -> dict:
    """Cut and rearrange texts; draws has four random numbers for each."""
    n, size = len(first) - 1, np.diff(first)
    line_ends = np.flatnonzero(data == ord("\n"))
    units = np.diff(np.searchsorted(line_ends, first))
    units += (size > 0) & (data[np.maximum(first[1:] - 1, 0)] != ord("\n")) if len(data) else 0
    cuts = np.sort(draws[:2] % (units + 1), axis=0)
    begin, end = _line_cut(first, line_ends, cuts[0]), _line_cut(first, line_ends, cuts[1])
    plain = (size == 0) | (draws[2] % 100 >= rate)
    plain[marks(data, first)[1]] = True
    form = np.where(plain, 0, np.where(draws[3] % 100 < suffix_first, 2, 1))
    moved = form > 0
    out_first = np.concatenate([[0], np.cumsum(size + 3 * MARK * moved)])
    base, prefix, middle, suffix = out_first[:-1], begin - first[:-1], end - begin, first[1:] - end
    to = np.choose(form, [  # where prefix, middle and suffix go
        np.stack([base, base + prefix, base + prefix + middle]),
        np.stack([base + MARK, base + 3 * MARK + prefix + suffix, base + 2 * MARK + prefix]),
        np.stack([base + 2 * MARK + suffix, base + 3 * MARK + prefix + suffix, base + MARK])])
    out = np.empty(out_first[-1], dtype=np.uint8)
    out[np.arange(len(data)) + shifts(len(data), np.stack([first[:-1], begin, end]).T.ravel(), to.T.ravel())] = data
    for mark, place in zip((PREFIX, MIDDLE, SUFFIX), to):
        out[(place[moved] - MARK)[:, None] + np.arange(MARK)] = np.frombuffer(mark, dtype=np.uint8)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return {"units": units, "form": np.array(FORMS, dtype=object)[form], "out": texts_of(out, out_first), "plain": plain,
            "prefix": characters[begin] - characters[first[:-1]], "middle": characters[end] - characters[begin]}


def restored(data: np.ndarray, first: np.ndarray, form: np.ndarray) -> pa.Array:
    """The texts that :func:`rearrange` got; null where the marks do not fit the form."""
    n, moved = len(first) - 1, form != PLAIN
    at, owner = marks(data, first)
    at, owner = at[moved[owner]], owner[moved[owner]]
    wrong = moved & (np.bincount(owner, minlength=n) != 3)
    at = at[~wrong[owner]].reshape(-1, 3)
    moved = moved & ~wrong
    begin = np.tile(first[:-1], (3, 1))
    size = np.stack([np.where(wrong, 0, np.diff(first)), np.zeros(n, np.int64), np.zeros(n, np.int64)])
    begin[:, moved] = at.T + MARK
    size[:, moved] = np.stack([at[:, 1], at[:, 2], first[1:][moved]]) - begin[:, moved]
    # Prefix, middle and suffix among the three parts as they stand.
    order = np.where(form == SUFFIX_FIRST, np.array([[1], [2], [0]]), np.where(moved, np.array([[0], [2], [1]]), np.array([[0], [1], [2]])))
    begin, size = np.take_along_axis(begin, order, axis=0).T.ravel(), np.take_along_axis(size, order, axis=0).T.ravel()
    start = np.concatenate([[0], np.cumsum(size)])
    back = np.arange(start[-1]) + shifts(start[-1], start[:-1], begin)
    return texts_of(data[back], start[::3], wrong)


def draws(key: str, seed: int) -> list[Column]:
    """Four random numbers of 32 bits for each row, which depend on its key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """(doc_id, n_lines, form, prefix_chars, middle_chars, output) of every document's whole text.

    `rate` per cent of the texts are rearranged; of these, `suffix_first` per cent put the suffix
    first (`spm`), the others the prefix (`psm`). Both cuts fall on line ends, drawn evenly, so any
    part may be empty. An empty or missing text, and one that already holds a mark, stays as it is
    (`plain`), with no part lengths. Rows with the same doc_id draw the same numbers.
    """
    @F.arrow_udf("n_lines long, form string, prefix_chars long, middle_chars long, output string")
    def move(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        data, first = text_bytes(texts)
        numbers = np.stack([column.to_numpy(zero_copy_only=False) for column in (a, b, c, d)])
        found = [rearrange(data[first[part.start]:first[part.stop]], first[part.start:part.stop + 1] - first[part.start],
                           numbers[:, part], rate, suffix_first) for part in runs(first)]
        plain = np.concatenate([f["plain"] for f in found]) if found else np.zeros(0, bool)

        def joined(name: str, kind: pa.DataType, **mask) -> pa.Array:
            return pa.array(np.concatenate([f[name] for f in found]) if found else [], kind, **mask)

        output = pa.concat_arrays([f["out"] for f in found]) if found else pa.array([], pa.large_string())
        return pa.StructArray.from_arrays(
            [joined("units", pa.int64()), joined("form", pa.string()), joined("prefix", pa.int64(), mask=plain),
             joined("middle", pa.int64(), mask=plain), output.cast(texts.type)],
            ["n_lines", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", move("text", *draws("doc_id", seed)).alias("moved")).select("doc_id", "moved.*")


def restore(output: str, form: str) -> Column:
    """The original text of a column of outputs and one of their forms; null where the two do not fit."""
    @F.arrow_udf("string")
    def put_back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        data, first = text_bytes(outputs)
        kinds = forms.to_numpy(zero_copy_only=False)
        found = [restored(data[first[part.start]:first[part.stop]], first[part.start:part.stop + 1] - first[part.start],
                          kinds[part]) for part in runs(first)]
        return pa.concat_arrays(found).cast(outputs.type) if found else pa.array([], outputs.type)

    return put_back(output, form)


def examples_with_digests(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256): a record of every
    example without its text, with the digest of the text rebuilt from it."""
    made = fill_in_middle(docs, **settings)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restore("output", "form"), 256).alias("restored_sha256"))
