"""Re-Pair grammar compression of token ids.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and again.  Each
rule names two earlier symbols, and the length of its expansion is stored with it, so one
document can be decoded without those before it.
"""

from dataclasses import dataclass

import numpy as np

HASH_BITS = 18
#: A pair gets a rule if it occurs this often in the shard.
OFTEN = 24
#: The last round is the one that removes less than this share of the symbols.
LEAST_GAIN = 0.03


@dataclass
class Shard:
    """Ids of consecutive documents as grammar rules and the symbols that are left."""

    first: int           #: the first symbol that stands for a rule; smaller ones are ids
    rules: np.ndarray    #: two symbols for each rule
    lengths: np.ndarray  #: ids in the expansion of each rule
    symbols: np.ndarray
    sizes: np.ndarray    #: symbols of each document


def compress(ids: np.ndarray, sizes: np.ndarray, first: int) -> Shard:
    """Replace frequent pairs inside documents of the given sizes; ``first`` exceeds every id."""
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), dtype=bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules, lengths = [np.zeros((0, 2), dtype=np.uint32)], np.ones(first, dtype=np.int64)
    while len(symbols) > OFTEN:
        a, b = symbols[:-1], symbols[1:]
        slot = (a * np.uint32(0x9E3779B1) ^ b * np.uint32(0x85EBCA77)) >> np.uint32(32 - HASH_BITS)
        often = np.flatnonzero(np.bincount(slot, minlength=1 << HASH_BITS) >= OFTEN)
        rule = np.full(1 << HASH_BITS, -1, dtype=np.int32)
        rule[often] = np.arange(len(often))
        which = rule[slot]
        at = np.flatnonzero((which >= 0) & ~last[:-1])
        if not len(at):
            break
        which = which[at]
        # Pairs may share a slot: the one seen last there gets the rule.
        sample = np.zeros(len(often), dtype=np.int64)
        sample[which] = at
        left, right = a[sample], b[sample]
        fits = (a[at] == left[which]) & (b[at] == right[which])
        at, which = at[fits], which[fits]
        # Of overlapping pairs, every other one is replaced.
        order = np.arange(len(at))
        begin = np.where(np.diff(at, prepend=-2) > 1, order, 0)
        chosen = (order - np.maximum.accumulate(begin)) % 2 == 0
        at, which = at[chosen], which[chosen]
        used = np.flatnonzero(np.bincount(which, minlength=len(often)))
        number = np.zeros(len(often), dtype=np.uint32)
        number[used] = np.arange(len(used))
        pairs = np.stack([left[used], right[used]], axis=1)
        known = len(lengths)
        rules.append(pairs)
        lengths = np.append(lengths, lengths[pairs].sum(axis=1))
        before = len(symbols)
        symbols[at] = known + number[which]
        last[at] = last[at + 1]
        stays = np.ones(before, dtype=bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
        if len(at) < LEAST_GAIN * before:
            break
    sizes = sizes.copy()
    sizes[sizes > 0] = np.diff(np.flatnonzero(last), prepend=-1)
    return Shard(first, np.concatenate(rules), lengths[first:], symbols, sizes)


def expand(shard: Shard, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids of the symbols from ``start`` to ``end``, as unsigned 32-bit integers."""
    symbols = shard.symbols[start:end].astype(np.int64)
    lengths = np.append(np.ones(shard.first, dtype=np.int64), shard.lengths)
    begins = np.cumsum(lengths) - lengths
    flat = np.arange(lengths.sum(), dtype=np.uint32)
    for k, (a, b) in enumerate(shard.rules.tolist(), shard.first):
        at, cut = begins[k], begins[k] + lengths[a]
        flat[at:cut] = flat[begins[a]:begins[a] + lengths[a]]
        flat[cut:at + lengths[k]] = flat[begins[b]:begins[b] + lengths[b]]
    sizes = lengths[symbols]
    ends = np.cumsum(sizes)
    return flat[np.repeat(begins[symbols] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
