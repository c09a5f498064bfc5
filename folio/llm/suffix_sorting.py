"""Two-stage suffix sorting of bytes, with NumPy.

Only suffixes that are smaller than the suffix one byte further on are sorted
directly. All others follow from them: a scan through the buckets of first
bytes, from the smallest on, puts each suffix's predecessor in place. The
order is exact up to ``depth`` bytes; suffixes that agree so far are neighbours.
"""

from __future__ import annotations

import numpy as np

from folio.llm.text_arrays import Texts


def packed_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow the end."""
    words = np.zeros(len(data) + 8, np.uint64)
    words[:len(data)] = data
    for reach in (1, 2, 4):
        words[:-reach] = words[:-reach] << np.uint64(8 * reach) | words[reach:]
    return words[:len(data) + 1]


def prefix_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the first ``length`` bytes of each suffix, or of all of a shorter one."""
    places = np.arange(len(data))
    return Texts(data, np.array([0, len(data)])).hashes(
        places, np.minimum(places + length, len(data)))


def _is_smaller(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; runs of a byte follow their end."""
    n = len(data)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(data[1:].astype(np.int16) - data[:-1])
    step[-1] = -1  # the empty suffix is the smallest
    changes = np.flatnonzero(step)
    return np.repeat(step[changes] > 0, np.diff(changes, prepend=-1))


def _sort_directly(places: np.ndarray, words: np.ndarray, prefixes: np.ndarray,
                   depth: int) -> np.ndarray:
    """Sort the suffixes at ``places`` by eight bytes at a time; only ties are looked at again.

    ``prefixes`` has a hash of the first ``depth`` bytes of each suffix.
    """
    last = len(words) - 1
    order = places[np.argsort(words[places])]
    keys = words[order]
    tied = np.r_[False, keys[1:] == keys[:-1]]
    at = 8
    # Ties form groups; ``head`` marks the first member of each.
    open_ = np.flatnonzero(tied | np.r_[tied[1:], False])
    head = ~tied[open_]
    while len(open_) and at < depth:
        # Groups that agree to the end, as those of copied text do, need no sorting.
        group = np.cumsum(head) - 1
        whole = prefixes[order[open_]]
        unlike = np.zeros(group[-1] + 1, bool)
        unlike[group[1:][~head[1:] & (whole[1:] != whole[:-1])]] = True
        kept = unlike[group]
        open_, head = open_[kept], head[kept]
        if not len(open_):
            break
        group = np.cumsum(head)
        keys = words[np.minimum(order[open_] + at, last)]
        apart = ~head[1:] & (keys[1:] != keys[:-1])
        if apart.any():
            # Groups that still agree need no sorting yet.
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[1:][apart]] = True
            part = np.flatnonzero(mixed[group])
            resorted = part[np.lexsort((keys[part], group[part]))]
            order[open_[part]] = order[open_[resorted]]
            keys[part] = keys[resorted]
            tied = np.r_[False, ~head[1:] & (keys[1:] == keys[:-1])]
            kept = tied | np.r_[tied[1:], False]
            open_, head = open_[kept], ~tied[kept]
        at += 8
    return order


def sort_suffixes(data: np.ndarray, depth: int, prefixes: np.ndarray | None = None) -> np.ndarray:
    """Places of all suffixes in ascending order of their first ``depth`` bytes.

    ``prefixes`` are the ``prefix_hashes`` of that length, where they are known.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    smaller = _is_smaller(data)
    if prefixes is None:
        prefixes = prefix_hashes(data, depth)
    direct = _sort_directly(np.flatnonzero(smaller), packed_bytes(data), prefixes, depth)
    bounds = np.searchsorted(data[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    buckets[data[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        induced = buckets[byte]
        # Within a run of one byte, each suffix places the one before it in the same bucket.
        wave = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        waves = [wave]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[data[wave] == byte]
            waves.append(wave)
        bucket = np.concatenate([*waves, direct[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        first = data[before]
        larger = first > byte
        before, first = before[larger], first[larger]
        grouped = np.argsort(first, kind="stable")
        before, first = before[grouped], first[grouped]
        begins = np.flatnonzero(np.r_[True, first[1:] != first[:-1]][:len(first)])
        for begin, end in zip(begins, np.r_[begins[1:], len(first)]):
            buckets[first[begin]].append(before[begin:end])
        buckets[byte] = []
    return np.concatenate(out)


def _agree(left: np.ndarray, right: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Compare the first ``length`` >= 8 bytes of the suffixes, eight at a time."""
    same = np.arange(len(left))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[words[left[same] + at] == words[right[same] + at]]
    out = np.zeros(len(left), bool)
    out[same] = True
    return out


def share_prefix(left: np.ndarray, right: np.ndarray, words: np.ndarray, prefixes: np.ndarray,
                 length: int) -> np.ndarray:
    """Whether the suffixes at ``left`` and ``right`` have a common prefix of ``length`` >= 8 bytes.

    ``words`` are the packed bytes of the text and ``prefixes`` its
    ``prefix_hashes`` of that length; both suffixes are as long. No place
    stands twice in ``right``.
    """
    out = prefixes[left] == prefixes[right]
    # Hashes only propose. Where the next places of a pair are a pair too, that one's bytes
    # follow, so one comparison is enough; the last pair of such a run is compared in full.
    partner = np.full(len(words) + 1, -2)
    partner[right[out]] = left[out]
    at = np.flatnonzero(partner >= 0)
    ends = at[partner[at + 1] != partner[at] + 1]
    if ((words[at] == words[partner[at]]).all()
            and _agree(partner[ends], ends, words, length).all()):
        return out
    return _agree(left, right, words, length)
