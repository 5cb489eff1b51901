"""Genotypes of many lines as arrays, in which each different genotype text is judged once and not once for each person.

Lines come as tab-joined genotypes (see ``joined_gts`` in ``genotypes.py``).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNKNOWN = 3


def genotype_codes(gts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """``line, code, texts``: for each cell its line and where ``texts`` has its genotype. Null lines have no cells."""
    cells = pc.split_pattern(gts, "\t")
    flat = pc.list_flatten(cells).dictionary_encode()
    return pc.list_parent_indices(cells).to_numpy(), flat.indices.to_numpy(), flat.dictionary.to_pylist()


def lists_of(values: np.ndarray, line: np.ndarray, n_lines: int) -> pa.Array:
    """One list of ``values`` for each line, from values in the order of their lines."""
    ends = np.cumsum(np.bincount(line, minlength=n_lines))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def carriers_of_alt(gts: pa.Array) -> pa.Array:
    """For lines with one ALT: how many people are called, copies of the ALT, and the places of the cells that have it."""
    line, code, texts = genotype_codes(gts)
    copies = np.array([re.split("[/|]", t).count("1") for t in texts], np.int64)[code]
    called = np.array([bool(re.search(r"[^./|]", t)) for t in texts], bool)[code]
    total = lambda weights: pa.array(np.bincount(line, weights, len(gts)).astype(np.int64))
    held = np.flatnonzero(copies)
    place = held - np.searchsorted(line, line[held])
    return pa.StructArray.from_arrays([total(called), total(copies), lists_of(place, line[held], len(gts))], ["called", "copies", "cells"])


def _copies(gt: str, allele: str) -> int:
    return gt.replace("|", "/").split("/").count(allele) if re.fullmatch("[0-9]+[/|][0-9]+", gt) else UNKNOWN


def dosage_texts(gts: pa.Array, allele: pa.Array, places: pa.Array) -> pa.Array:
    """A text for each line with a digit for each person: copies of ``allele``, or ``UNKNOWN`` without two known alleles.

    ``places`` lists which cell is a person's, null for people without one.
    """
    line, code, texts = genotype_codes(gts)
    alleles = allele.dictionary_encode()
    table = np.array([[_copies(t, a) for t in texts] for a in alleles.dictionary.to_pylist()], np.uint8).reshape(len(alleles.dictionary), -1)
    found = table[alleles.indices.to_numpy()[line], code]
    sizes = np.bincount(line, minlength=len(gts))
    owner, cell = pc.list_parent_indices(places).to_numpy(), pc.fill_null(pc.list_flatten(places), -1).to_numpy()
    digits = np.full(len(cell), UNKNOWN, np.uint8)
    listed = (cell >= 0) & (cell < sizes[owner])
    digits[listed] = found[((np.cumsum(sizes) - sizes)[owner] + cell)[listed]]
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(gts)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(gts), pa.py_buffer(ends), pa.py_buffer(digits + ord("0")))


def _cut_list(value: str, number: str, k: int, n: int) -> str:
    parts = value.split(",")
    tri = k * (k + 1) // 2
    if number == "A" and len(parts) == n:
        return parts[k - 1]
    if number in "RG" and len(parts) == n + 1:
        return f"{parts[0]},{parts[k]}"
    if number == "G" and len(parts) == (n + 1) * (n + 2) // 2:
        return f"{parts[0]},{parts[tri]},{parts[tri + k]}"
    return value


def recoded(gt: str, k: int) -> str:
    """A genotype with allele ``k`` as 1 and other ALTs as 0."""
    return re.sub(r"(?<![^/|])[0-9]+(?![^/|])", lambda a: "1" if a[0] == str(k) else "0", gt)


def cells_of_alt(calls: pa.Array, numbers: pa.Array, alt_idx: pa.Array, n_alts: pa.Array) -> pa.Array:
    """Lines of sample cells cut to one ALT, with genotypes recoded to it.

    ``numbers`` has a text for each line with the declared Number of its FORMAT
    fields, or ``GT``, joined by ``:``. Lists whose length doesn't fit are copied. Null lines stay null.
    """
    cells = pc.split_pattern(calls, "\t")
    fields = pc.split_pattern(pc.list_flatten(cells), ":")
    texts = pc.list_flatten(fields).dictionary_encode()
    code, size = texts.indices.to_numpy().astype(np.int64), len(texts.dictionary)
    cell = pc.list_parent_indices(fields).to_numpy()
    slot = np.arange(len(code)) - fields.offsets.to_numpy()[cell]
    # What to do with a field depends on its place and on what few kinds of lines there are.
    lines = list(zip(numbers.to_pylist(), alt_idx.to_pylist(), n_alts.to_pylist()))
    kinds = {kind: i for i, kind in enumerate(dict.fromkeys(lines))}
    width = int(slot.max(initial=0)) + 1
    steps = [(number, k, n) for declared, k, n in kinds for number in ((declared or "").split(":") + [""] * width)[:width]]
    cut = np.array([number in ("GT", "A", "R", "G") for number, _, _ in steps], bool)
    step = np.array([kinds[line] for line in lines], np.int64)[pc.list_parent_indices(cells).to_numpy()[cell]] * width + slot
    at = np.flatnonzero(cut[step]) if len(step) else np.array([], np.int64)
    different = pa.array(step[at] * size + code[at], pa.int64()).dictionary_encode()
    old, new = texts.dictionary.to_pylist(), []
    for key in different.dictionary.to_pylist():
        (number, k, n), value = steps[key // size], old[key % size]
        new.append(recoded(value, k) if number == "GT" else _cut_list(value, number, k, n))
    code[at] = size + different.indices.to_numpy()
    values = pa.array(old + new, pa.string()).take(pa.array(code))
    joined = pc.binary_join(pa.ListArray.from_arrays(fields.offsets, values), ":")
    return pc.if_else(calls.is_valid(), pc.binary_join(pa.ListArray.from_arrays(cells.offsets, joined), "\t"), None)


def gts_of_alt(gts: pa.Array, alt_idx: pa.Array) -> pa.Array:
    """Each line's genotypes, recoded to one ALT, as a list."""
    cells = pc.split_pattern(gts, "\t")
    texts = pc.list_flatten(cells).dictionary_encode()
    size, old = len(texts.dictionary), texts.dictionary.to_pylist()
    k = alt_idx.to_numpy().astype(np.int64)[pc.list_parent_indices(cells).to_numpy()]
    different = pa.array(k * size + texts.indices.to_numpy(), pa.int64()).dictionary_encode()
    new = pa.array([recoded(old[key % size], key // size) for key in different.dictionary.to_pylist()], pa.string())
    return pa.ListArray.from_arrays(cells.offsets, new.take(different.indices))


def _depth(parts: list[str], i: int) -> int:
    return int(parts[i]) if i < len(parts) and re.fullmatch("-?[0-9]{1,18}", parts[i]) else 0


def depths_of_alt(calls: pa.Array, slot: pa.Array, alt_idx: pa.Array) -> pa.Array:
    """For each cell the depths of REF and one ALT from its field number ``slot``; an empty list without that field."""
    cells = pc.split_pattern(calls, "\t")
    fields = pc.split_pattern(pc.list_flatten(cells), ":")
    line, ends = pc.list_parent_indices(cells).to_numpy(), fields.offsets.to_numpy()
    wanted = slot.to_numpy()[line]
    at = ends[:-1] + wanted
    listed = (wanted >= 0) & (at < ends[1:])
    texts = pc.list_flatten(fields).take(pa.array(at[listed])).dictionary_encode()
    size, old = len(texts.dictionary), texts.dictionary.to_pylist()
    different = pa.array(alt_idx.to_numpy().astype(np.int64)[line[listed]] * size + texts.indices.to_numpy(), pa.int64()).dictionary_encode()
    split = [(old[key % size].split(","), key // size) for key in different.dictionary.to_pylist()]
    depths = np.array([(_depth(parts, 0), _depth(parts, k)) for parts, k in split], np.int64).reshape(-1, 2)
    pairs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(2 * listed)), pa.int32()), pa.array(depths[different.indices.to_numpy()].ravel()))
    return pa.ListArray.from_arrays(cells.offsets, pairs)
