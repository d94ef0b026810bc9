"""Removal of long passages that already stand in an earlier document.

Two equal strings of ``span`` bytes have the same smallest 24-byte gram inside
them (their anchor). Documents are dealt into groups by id; anchors that more
than one document holds lead the strings around them to a common task, which indexes
the earlier documents' strings by runs and streams the later ones' through that index.
Copies collapse inside each group first, so no task sees every copy of a passage.
Text around an anchor that very many documents hold stays in its own group: an index
there reduces it to distinct strings with their smallest document id, and only those
smallest ids are compared between groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.common import text_bytes
from gridlens.llm.run_index import eight_symbols, join_pieces, repeated_starts

GRAM = 24  # long enough to be rare by chance, short enough to leave room for a choice
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # one for 8 bytes
GROUP_BYTES = 8 << 20  # text handled by one task at a time
PARTS = 4  # groups of pieces for each group of documents, as an index takes more memory than text
BLOCK = 256  # neighbouring anchors within so many bytes travel together
CROWD = 2048  # places of an anchor from which on the text around it isn't led to one task
CROWDED = np.int64(1 << 62)  # marks the keys of such anchors
LAST = 2**63 - 2  # the id that stands for a null one; the largest number means no id at all
STRIDE = 1 << 17
LOW = np.uint64(STRIDE - 1)

ANCHORS = "hash_group int, home int, ids binary, blocks binary, shared binary"
HITS = "home int, ids binary, keys binary"
SPANS = "kind int, home int, owners binary, keys binary, rows binary, starts binary, sizes binary, content binary"
PIECES = f"piece_group int, {SPANS}"
# Kinds of rows: spans to cut, text to index, spans to judge by their strings, and strings with their smallest ids.
CUT, INDEX, JUDGE, STRINGS = range(4)


def _documents(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A group's rows in a fixed order, their bytes joined, and where each starts and ends."""
    table = table.take(pc.sort_indices(table, [("id", "ascending"), ("body", "ascending")]))
    sizes = pc.fill_null(pc.binary_length(table["body"]), 0).to_numpy().astype(np.int64)
    joined = np.frombuffer(b"".join(table["body"].drop_null().to_pylist()), np.uint8)
    ends = np.cumsum(sizes)
    return table, joined, ends - sizes, ends


def _anchors(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """The smallest gram of every ``span``-byte string: its position and 63-bit id.

    Also where the first and the last of the neighbouring strings start whose smallest it is.
    """
    long = ends - starts >= span
    edge = np.zeros(len(text) + 1, np.int8)
    edge[starts[long]] += 1
    edge[ends[long] - span + 1] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    width = span - GRAM + 1
    places, ids = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    begins, lasts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for base in range(0, len(text) - span + 1, STRIDE - span):
        part = text[base : base + STRIDE]
        words = np.empty(len(part) - 7, np.uint64)
        for shift in range(8):
            size = len(words[shift::8])
            words[shift::8] = part[shift : shift + 8 * size].view("<u8")
        mixed = words[: len(part) - GRAM + 1] * FACTORS[0]
        for at, factor in enumerate(FACTORS[1:], 1):
            mixed ^= words[8 * at : 8 * at + len(mixed)] * factor
        mixed ^= mixed >> np.uint64(31)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed &= ~LOW
        mixed |= np.arange(len(mixed), dtype=np.uint64)
        size, least = 1, mixed
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        valid = inside[base : base + len(least)]
        change = least[1:] != least[:-1]
        first = np.flatnonzero(valid & np.concatenate([[True], change | ~valid[:-1]]))
        begins.append(first + base)
        lasts.append(np.flatnonzero(valid & np.concatenate([change | ~valid[1:], [True]])) + base)
        chosen = least[first]
        places.append((chosen & LOW).astype(np.int64) + base)
        ids.append((chosen >> np.uint64(17)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(1))
    place, anchor = np.concatenate(places), np.concatenate(ids)
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    tails = np.append(heads[1:], len(place))[: len(heads)] - 1
    return place[heads], anchor[heads], np.concatenate(begins)[heads], np.concatenate(lasts)[tails]


def _split(group: np.ndarray, *columns: np.ndarray):
    """Each group number with its part of the columns, which keep their order."""
    order = np.argsort(group, kind="stable")
    heads = np.flatnonzero(np.diff(group[order], prepend=-1))
    for rows in np.split(order, heads[1:]) if len(order) else []:
        yield int(group[rows[0]]), [c[rows] for c in columns]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [f.strip().split(" ") for f in schema.split(",")]
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.Table.from_pydict(
        {name: [r[i] for r in rows] for i, (name, _) in enumerate(fields)},
        schema=pa.schema([(name, kinds[kind]) for name, kind in fields]),
    )


def _unpack(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _kind(table: pa.Table, kind: int) -> pa.Table:
    return table.filter(pc.equal(table["kind"], kind))


def _shares(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Row numbers in runs of about ``most`` bytes."""
    share = np.cumsum(sizes) // most
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(share)) + 1) if len(sizes) else []


def _string_keys(text: np.ndarray, at: np.ndarray, span: int) -> np.ndarray:
    """128-bit keys of the ``span``-symbol strings at the given places."""
    words = eight_symbols(text)
    keys = np.zeros((len(at), 2), np.uint64)
    for shift in sorted({*range(0, span - 8, 8), span - 8}):
        keys ^= words[at + shift][:, None]
        keys *= FACTORS[:2]
        keys ^= keys >> np.uint64(31)
    return keys.view("S16").ravel()


def _string_starts(sizes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Each whole string of joined pieces: the number of its piece, and where it starts."""
    whole = sizes - span + 1
    item = np.repeat(np.arange(len(sizes)), whole)
    inside = np.arange(len(item)) - np.repeat(np.cumsum(whole) - whole, whole)
    return item, (np.cumsum(sizes + 1) - sizes - 1)[item] + inside


def _group_anchors(span: int, groups: int):
    """Each group's distinct anchors, dealt by their ids."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, text, starts, ends = _documents(table)
        place, anchor, _, _ = _anchors(text, starts, ends, span)
        row = np.searchsorted(ends, place, side="right")
        order = np.argsort(anchor, kind="stable")
        anchor, row, place = anchor[order], row[order], place[order]
        heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
        tails = np.append(heads[1:], len(anchor))[: len(heads)] - 1
        # 0 for an anchor of a single document, otherwise the number of binary digits of its count.
        shared = np.where(row[heads] != row[tails], np.frexp(tails - heads + 1.0)[1], 0).astype(np.uint8)
        ids = anchor[heads]
        parts = _split(
            (ids % np.uint64(groups)).astype(np.int64),
            ids // np.uint64(groups) & np.uint64(0xFFFFFFFF), place[heads] // BLOCK, shared,
        )
        home = key[0].as_py()
        return _table(
            [(g, home, i.astype("<u4").tobytes(), b.astype("<u4").tobytes(), s.tobytes()) for g, (i, b, s) in parts],
            ANCHORS,
        )

    return run


def _repeated_anchors(crowd: int):
    """Anchors of more than one document, with one key each, sent back to their groups."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("home")
        group = table["hash_group"][0].as_py()
        ids = _unpack(table, "ids", "<u4")
        counts = pc.binary_length(table["ids"]).to_numpy() // 4
        homes = np.repeat(table["home"].to_numpy(), counts)
        order = np.argsort(ids, kind="stable")
        sorted_ids = ids[order]
        heads = np.flatnonzero(np.diff(sorted_ids.astype(np.int64), prepend=-1))
        sizes = np.diff(np.append(heads, len(ids)))
        shared = _unpack(table, "shared", np.uint8)[order].astype(np.int64)
        places = np.add.reduceat(1 << shared, heads)
        shared = np.add.reduceat(shared, heads)
        keep = np.repeat((sizes > 1) | (shared > 0), sizes)
        first = order[heads]
        keys = (homes[first].astype(np.int64) << 32) | _unpack(table, "blocks", "<u4")[first]
        keys = np.repeat(np.where(places > crowd, keys | CROWDED, keys), sizes)[keep]
        order = order[keep]
        whole = (ids[order].astype(np.uint64) << np.uint64(32)) | np.uint64(group)
        return _table([(h, i.tobytes(), k.tobytes()) for h, (i, k) in _split(homes[order], whole, keys)], HITS)

    return run


def _pieces(span: int, groups: int, share_bytes: int):
    """The strings around repeated anchors, dealt by the anchors' keys.

    Of equal pieces in a group only those of the smallest document id are
    compared further; the later ones are repeats whatever the rest holds. Around
    crowded anchors the group sends the smallest id of each string, not the text.
    """

    def run(key: tuple[pa.Scalar, ...], table: pa.Table, hits: pa.Table) -> pa.Table:
        if not hits.num_rows or not table.num_rows:
            return _table([], PIECES)
        table, text, starts, ends = _documents(table)
        doc_ids = table["id"].to_numpy()
        _, anchor, start, last = _anchors(text, starts, ends, span)
        whole = ((anchor // np.uint64(groups) & np.uint64(0xFFFFFFFF)) << np.uint64(32)) | anchor % np.uint64(groups)
        known, keys = _unpack(hits, "ids", np.uint64), _unpack(hits, "keys", np.int64)
        order = np.argsort(known)
        known, keys = known[order], keys[order]
        at = np.minimum(np.searchsorted(known, whole), len(known) - 1)
        hit = known[at] == whole
        start, last, keys = start[hit], last[hit], keys[at[hit]]
        # A piece has the strings of its own key's anchors and no others.
        joined = (np.diff(keys) == 0) & (start[1:] == last[:-1] + 1)
        heads = np.flatnonzero(np.concatenate([[True], ~joined])[: len(start)])
        tails = np.append(heads[1:], len(start))[: len(heads)] - 1
        start, end, keys = start[heads], last[tails] + span, keys[heads]
        row = np.searchsorted(ends, start, side="right")
        data = text.tobytes()
        content = [data[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        seen: dict[bytes, int] = {}
        owner = doc_ids[row]
        first = np.fromiter((seen.setdefault(c, i) for i, c in enumerate(content)), np.int64, len(content))
        settled = owner > owner[first]
        home = key[0].as_py()
        crowded = keys >= CROWDED
        keys = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).astype(np.int64)
        spread = keys % (PARTS * groups)
        keys = keys.astype("<u4")  # keys that become equal only share their halving
        rows = []
        for kind, those in ((CUT, settled), (INDEX, ~settled & ~crowded), (JUDGE, ~settled & crowded)):
            chosen = np.flatnonzero(those)
            group = spread[chosen] if kind == INDEX else np.full(len(chosen), home % groups)
            for g, (part,) in _split(group, chosen):
                r = row[part]
                rows.append((
                    g, kind, home, owner[part].astype(np.int64).tobytes() if kind == INDEX else b"",
                    keys[part].tobytes() if kind == INDEX else b"",
                    r.astype(np.int64).tobytes(), (start[part] - starts[r]).tobytes(), (end[part] - start[part]).tobytes(),
                    b"".join([content[i] for i in part.tolist()]) if kind == INDEX else b"",
                ))
        # The last chosen are those to judge.
        for share in _shares((end - start)[chosen], share_bytes):
            part = chosen[share]
            owners = owner[part].astype(np.int64)
            around, repeated = repeated_starts([content[i] for i in part.tolist()], owners, keys[part], span)
            sizes = (end - start)[part]
            item, at = _string_starts(sizes, span)
            new = ~repeated[at]
            strings, one = np.unique(_string_keys(around, at[new], span), return_index=True)
            group = (strings.view(np.uint64)[::2] % np.uint64(PARTS * groups)).astype(np.int64)
            for g, (s, o) in _split(group, strings, owners[item[new][one]]):
                rows.append((g, STRINGS, home, o.tobytes(), b"", b"", b"", b"", s.tobytes()))
        return _table(rows, PIECES)

    return run


def _smallest_ids(table: pa.Table) -> pa.Table:
    """The smallest id that any group has for each string, sent back to all groups that hold it."""
    strings, owners = _unpack(table, "content", "S16"), _unpack(table, "owners", np.int64)
    homes = np.repeat(table["home"].to_numpy(), pc.binary_length(table["owners"]).to_numpy() // 8)
    distinct, number = np.unique(strings, return_inverse=True)
    least = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(least, number, owners)
    return _table(
        [(STRINGS, h, o.tobytes(), b"", b"", b"", b"", s.tobytes()) for h, (o, s) in _split(homes, least[number], strings)],
        SPANS,
    )


def _repeated_spans(span: int):
    """Runs of bytes covered by strings that a smaller document id also holds."""

    def run(table: pa.Table) -> pa.Table:
        table = table.drop_columns("piece_group")
        settled = pa.concat_tables([_kind(table, CUT), _kind(table, JUDGE), _smallest_ids(_kind(table, STRINGS))])
        table = _kind(table, INDEX)
        if not table.num_rows:
            return settled
        owners, rows, starts, sizes = (_unpack(table, c, np.int64) for c in ("owners", "rows", "starts", "sizes"))
        keys = _unpack(table, "keys", "<u4")
        homes = np.repeat(table["home"].to_numpy(), pc.binary_length(table["rows"]).to_numpy() // 8)
        data = b"".join(table["content"].to_pylist())
        ends = np.cumsum(sizes)
        numbers: dict[bytes, int] = {}
        number = np.fromiter(
            (numbers.setdefault(data[b - n : b], len(numbers)) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)),
            np.int64, len(sizes),
        )
        pieces = list(numbers)
        least = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(least, number, owners)
        key = np.empty(len(pieces), keys.dtype)
        key[number] = keys  # equal pieces have equal keys
        text, repeated = repeated_starts(pieces, least, key, span)
        lengths = np.array([len(p) for p in pieces])
        piece_of = np.repeat(np.arange(len(pieces)), lengths + 1)
        hits = np.flatnonzero(repeated)
        edge = np.zeros(len(text) + 1, np.int32)
        np.add.at(edge, hits, 1)
        np.add.at(edge, hits + span, -1)
        covered = np.concatenate([[False], np.cumsum(edge[:-1]) > 0, [False]])
        change = np.flatnonzero(covered[1:] != covered[:-1])
        run_start, run_end = change[::2], change[1::2]
        run_piece = piece_of[run_start]
        run_start, run_end = (x - (np.cumsum(lengths + 1) - lengths - 1)[run_piece] for x in (run_start, run_end))
        # A later document with an equal piece repeats all of it; the first, only the runs.
        later = owners > least[number]
        counts = np.where(later, 0, np.bincount(run_piece, minlength=len(pieces))[number])
        item = np.repeat(np.arange(len(number)), counts)
        begin = np.searchsorted(run_piece, number[item])
        run_no = begin + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        out_item = np.concatenate([np.flatnonzero(later), item])
        out_start = np.concatenate([starts[later], starts[item] + run_start[run_no]])
        out_size = np.concatenate([sizes[later], (run_end - run_start)[run_no]])
        found = _table(
            [
                (CUT, h, b"", b"", r.tobytes(), s.tobytes(), n.tobytes(), b"")
                for h, (r, s, n) in _split(homes[out_item], rows[out_item], out_start, out_size)
            ],
            SPANS,
        )
        return pa.concat_tables([settled, found])

    return run


def _judged(spans: pa.Table, text: np.ndarray, starts: np.ndarray, ids: np.ndarray, span: int, share_bytes: int):
    """Places of the strings in the spans to judge that a smaller document id also holds."""
    known = _kind(spans, STRINGS)
    strings, one = np.unique(_unpack(known, "content", "S16"), return_index=True)
    least = _unpack(known, "owners", np.int64)[one]
    rows, at, sizes = (_unpack(_kind(spans, JUDGE), c, np.int64) for c in ("rows", "starts", "sizes"))
    at = starts[rows] + at
    for share in _shares(sizes, share_bytes):
        begin, size = at[share], sizes[share]
        around = join_pieces([text[a : a + n].tobytes() for a, n in zip(begin.tolist(), size.tolist(), strict=True)])
        item, place = _string_starts(size, span)
        earlier = least[np.searchsorted(strings, _string_keys(around, place, span))] < ids[rows[share]][item]
        yield (place + (begin - np.cumsum(size + 1) + size + 1)[item])[earlier]


def _without_spans(schema: pa.Schema, span: int, share_bytes: int, whole_characters: bool):
    """Each document's bytes without the repeated ones, with the runs removed."""

    def run(table: pa.Table, spans: pa.Table) -> pa.Table:
        table, text, starts, ends = _documents(table)
        rows, at, sizes = (_unpack(_kind(spans, CUT), c, np.int64) for c in ("rows", "starts", "sizes"))
        edge = np.zeros(len(text) + 1, np.int32)
        np.add.at(edge, starts[rows] + at, 1)
        np.add.at(edge, starts[rows] + at + sizes, -1)
        for places in _judged(spans, text, starts, table["id"].to_numpy(), span, share_bytes):
            np.add.at(edge, places, 1)
            np.add.at(edge, places + span, -1)
        covered = np.cumsum(edge[:-1]) > 0
        if whole_characters and len(text):
            inner = (text[1:] & 0xC0) == 0x80  # bytes that continue the character before
            for _ in range(3):  # a character has at most four bytes
                covered[:-1] |= covered[1:] & inner
                covered[1:] |= covered[:-1] & inner
        first = covered.copy()
        first[1:] &= ~covered[:-1]
        inner = starts[starts < len(text)]
        first[inner] = covered[inner]
        totals = np.concatenate([[0], np.cumsum(covered)])
        runs = np.concatenate([[0], np.cumsum(first)])
        kept = text[~covered].tobytes()
        offset = np.concatenate([starts - totals[starts], [len(kept)]])
        results = {
            "kept": [kept[a:b] for a, b in zip(offset[:-1].tolist(), offset[1:].tolist(), strict=True)],
            "n_bytes": ends - starts,
            "n_removed": totals[ends] - totals[starts],
            "n_spans": runs[ends] - runs[starts],
        }
        columns = {name: results[name] if name in results else table[name] for name in schema.names}
        return pa.Table.from_pydict(columns, schema=schema)

    return run


def remove_repeats(
    docs: DataFrame, span: int = 50, id_col: str = "doc_id", text_col: str = "text",
    group_bytes: int = GROUP_BYTES, whole_characters: bool = False,
) -> DataFrame:
    """Cut every byte covered by a ``span``-byte string of a document with a smaller id.

    Texts are UTF-8 bytes, a null text is empty, and matches never cross documents.
    Strings are judged on the input, so what is cut elsewhere doesn't matter. Rows
    with equal ids don't count as earlier than each other, and null ids come last. With
    ``whole_characters``, characters that a cut would split go as a whole. Returns the input's
    columns, with ``kept`` (binary, the bytes left), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (runs cut) in place of any input columns so named.
    """
    if span <= GRAM:
        raise ValueError(f"span must be over {GRAM} bytes")
    groups = text_bytes(docs, text_col) // group_bytes + 1
    share_bytes = group_bytes // PARTS
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(groups)).cast("int").alias("home"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
        F.col(text_col).cast("binary").alias("body"),
        F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("rest"),
    )
    homes = dealt.groupBy("home")
    anchors = homes.applyInArrow(_group_anchors(span, groups), ANCHORS)
    hits = anchors.groupBy("hash_group").applyInArrow(_repeated_anchors(CROWD), HITS)
    pieces = homes.cogroup(hits.groupBy("home")).applyInArrow(_pieces(span, groups, share_bytes), PIECES)
    spans = pieces.groupBy("piece_group").applyInArrow(_repeated_spans(span), SPANS)
    out = T.StructType([
        dealt.schema["rest"], T.StructField("kept", T.BinaryType()),
        *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
    ])
    from pyspark.sql.pandas.types import to_arrow_schema

    cut = homes.cogroup(spans.groupBy("home")).applyInArrow(_without_spans(to_arrow_schema(out), span, share_bytes, whole_characters), out)
    made = [f.name for f in out.fields[1:]]
    return cut.select(*[F.col("rest")[c].alias(c) for c in docs.columns if c not in (text_col, *made)], *made)
