"""Turn documents into examples that teach a model to fill in a missing middle.

A text is cut between tokens into prefix, middle and suffix, and the middle moves to the end, each
part behind its marker. A token is a word with the blanks before it, or the blanks at the end.

All texts of a batch are moved at once. A part of a text keeps its order, so each of its bytes
moves by the same distance. The differences between the distances of one part and the next are
noted where the parts begin; their running sum tells every byte where to go. Read the other way,
the same sums tell where each byte of the original lies in the output.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.buffers import blocks, bytes_of, texts_of

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The order of the parts behind their markers, by form.
ORDER = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Parts as they follow each other in the original text.
_PARTS = (PREFIX, MIDDLE, SUFFIX)
# Bytes of text moved at a time.
BLOCK = 4 << 20
_RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def _displacements(starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, if those from each start on move by its distance."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, starts, np.diff(distances, prepend=0))
    return np.cumsum(changes)[:size]


def _marks(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where a marker begins; none reaches over the end of a text."""
    named = np.isin(data[1:-1], np.frombuffer(PREFIX + SUFFIX + MIDDLE, np.uint8)[1::3])
    at = np.flatnonzero((data[:-2] == ord("<")) & named & (data[2:] == ord(">")))
    return at[np.searchsorted(bounds, at, "right") == np.searchsorted(bounds, at + 2, "right")]


def _token_cuts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Callable]:
    """How many tokens each text has, and a function that tells where its first k tokens end."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    ends = np.zeros(len(data), bool)
    ends[:-1] = ~blank[:-1] & blank[1:]
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    places = np.flatnonzero(ends) + 1
    before = np.searchsorted(places, bounds, "right")
    return np.diff(before), lambda k: np.where(k > 0, np.append(places, 0)[before[:-1] + k - 1], bounds[:-1])


def _placed(order: np.ndarray, sizes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Where each part of each text begins in an output that has the parts in the given order,
    a marker before each. Columns are the parts as in the original."""
    spans = np.take_along_axis(sizes, order, 1) + len(PREFIX)
    at = begin[:, None] + np.cumsum(spans, 1) - spans + len(PREFIX)
    out = np.empty_like(at)
    np.put_along_axis(out, order, at, 1)
    return out


def _order_of(form: np.ndarray) -> np.ndarray:
    """For each text the parts, numbered as in the original, in the order of the output."""
    spm, psm = (np.array([_PARTS.index(part) for part in ORDER[name]]) for name in ("spm", "psm"))
    return np.where((form == "spm")[:, None], spm, psm)


def _rearranged(texts: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int) -> pa.StructArray:
    data, bounds = bytes_of(texts)
    n, cut = _token_cuts(data, bounds)
    first, second = draws[0] % (n + 1), draws[1] % (n + 1)
    cuts = np.stack([bounds[:-1], cut(np.minimum(first, second)), cut(np.maximum(first, second)), bounds[1:]], 1)
    marked = np.zeros(len(n), bool)
    marked[np.searchsorted(bounds, _marks(data, bounds), "right") - 1] = True
    plain = (np.diff(bounds) == 0) | marked | (draws[2] % 100 >= rate)
    form = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first, "spm", "psm"))

    sizes = np.diff(cuts, axis=1)
    out_bounds = np.concatenate([[0], np.cumsum(np.diff(bounds) + np.where(plain, 0, 3 * len(PREFIX)))])
    order = _order_of(form)
    places = np.where(plain[:, None], out_bounds[:-1, None] + cuts[:, :3] - cuts[:, :1], _placed(order, sizes, out_bounds[:-1]))
    moved = _displacements(cuts[:, :3].ravel(), (places - cuts[:, :3]).ravel(), len(data))
    output = np.empty(out_bounds[-1], np.uint8)
    output[np.arange(len(data)) + moved] = data
    marker = np.frombuffer(b"".join(_PARTS), np.uint8).reshape(3, -1)
    for part in range(3):
        at = places[~plain, part]
        output[at[:, None] + np.arange(-len(PREFIX), 0)] = marker[part]

    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.diff(letters[cuts], axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(n.astype(np.int64)), pa.array(form.tolist(), pa.string()), pa.array(chars[:, 0], mask=plain),
         pa.array(chars[:, 1], mask=plain), texts_of(output, out_bounds)],
        ["n", "form", "prefix_chars", "middle_chars", "output"])


def _put_back(outputs: pa.Array, form: np.ndarray) -> pa.Array:
    data, bounds = bytes_of(outputs)
    plain = form == "plain"
    at = _marks(data, bounds)
    at = at[~plain[np.searchsorted(bounds, at, "right") - 1]].reshape(-1, 3)
    # Parts in the order of the output: each begins behind its marker and ends at the next one.
    begin = at + len(PREFIX)
    sizes = np.concatenate([at[:, 1:], bounds[1:][~plain, None]], 1) - begin
    order = np.argsort(_order_of(form[~plain]), 1)
    starts, lengths = np.zeros((len(form), 3), np.int64), np.zeros((len(form), 3), np.int64)
    starts[plain], lengths[plain, 0] = bounds[:-1][plain, None], np.diff(bounds)[plain]
    starts[~plain], lengths[~plain] = np.take_along_axis(begin, order, 1), np.take_along_axis(sizes, order, 1)
    ends = np.cumsum(lengths.ravel())
    texts = np.concatenate([[0], ends[2::3]])
    own = ends - lengths.ravel()
    source = np.arange(texts[-1]) + _displacements(own, starts.ravel() - own, texts[-1])
    return texts_of(data[source], texts)


def _joined(parts: list[pa.Array], empty: pa.DataType) -> pa.Array:
    return pa.concat_arrays(parts) if parts else pa.array([], empty)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers for each document, always the same for a seed and an id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42,
                   rate: int = 50, suffix_first: int = 80, into: str = "example") -> DataFrame:
    """``docs`` with a struct column ``into``: ``n`` tokens, ``form``, ``output``, and the
    characters of prefix and middle.

    Out of a hundred texts ``rate`` are cut, and of a hundred cut ones ``suffix_first`` have
    the suffix first (form ``spm``, otherwise ``psm``). All others stay as they are (``plain``,
    with null lengths), and so do empty texts and those that hold a marker. A null text counts
    as empty. Documents with the same id, or none, are cut by the same numbers. Rows and other
    columns are kept; one that is named ``into`` is replaced.
    """
    def examples(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        numbers = [column.to_numpy() for column in (a, b, c, d)]
        return _joined([_rearranged(texts[rows], [column[rows] for column in numbers], rate, suffix_first)
                        for rows in blocks(texts, BLOCK)], pa.struct([]))

    made = F.arrow_udf(examples, _RESULT)
    return docs.withColumn(into, made(F.coalesce(text, F.lit("")), *draws(F.col(doc_id), seed)))


def restored(output: Column, form: Column) -> Column:
    """The original text of an example."""
    def texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = np.array(forms.to_pylist(), dtype=object)
        return _joined([_put_back(outputs[rows], names[rows]) for rows in blocks(outputs, BLOCK)], pa.string())

    return F.arrow_udf(texts, "string")(output, form)
