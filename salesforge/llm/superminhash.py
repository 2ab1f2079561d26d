"""SuperMinHash signatures of many sets at a time."""

from __future__ import annotations

import numpy as np

from salesforge.llm.shingles import mix

#: Elements whose permutations are held at a time.
BLOCK = 1 << 15


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; equal slots estimate the Jaccard similarity.

    Every element draws one random permutation of the slots, and puts a value
    of ``[j, j + 1)`` into the slot of rank ``j``.  A slot keeps its smallest
    value.  The ranks are drawn one after another, for all elements at once;
    a set is finished as soon as no later rank can lower any of its slots.
    An empty set keeps the largest value everywhere.
    """
    if not 2 <= slots <= 256:
        raise ValueError("slots must be between 2 and 256")
    out = np.full((len(sets), slots), np.iinfo(np.uint64).max, np.uint64)
    start = 0
    while start < len(sets):
        end, held = start, 0
        while end < len(sets) and (end == start or held + len(sets[end]) <= BLOCK):
            held += len(sets[end])
            end += 1
        if end == start + 1:
            for part in range(0, len(sets[start]), BLOCK):
                _lower(out[start:end], [sets[start][part : part + BLOCK]])
        else:
            _lower(out[start:end], sets[start:end])
        start = end
    return out


def _lower(out: np.ndarray, sets: list[np.ndarray]) -> None:
    """Lower the slots of ``out`` to the values that the elements of ``sets`` bring."""
    slots = out.shape[1]
    flat = out.reshape(-1)
    element = np.concatenate(sets).astype(np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(element), 1))
    row = np.arange(len(element))
    for rank in range(slots):
        if not len(row):
            return
        draw = mix(element + np.uint64((rank + 1) * 0xD1B54A32D192ED03 % (1 << 64)))
        other = rank + ((draw & np.uint64(0xFFFFFF)) * np.uint64(slots - rank) >> np.uint64(24)).astype(np.int64)
        slot = order[row, other]
        order[row, other] = order[row, rank]
        value = (np.uint64(rank) << np.uint64(56)) | (draw >> np.uint64(8))
        np.minimum.at(flat, owner * slots + slot, value)
        worst = out.max(axis=1) >> np.uint64(56)
        going = (worst > rank)[owner]
        if not going.all():
            element, owner, row = element[going], owner[going], row[going]


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive slots."""
    rows = signature.shape[1] // bands
    parts = mix(signature[:, : rows * bands].reshape(len(signature), bands, rows))
    key = np.zeros((len(signature), bands), np.uint64)
    for i in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return key.view(np.int64)
