"""Grammar compression of token ids by repeated pair replacement.

Pairs of neighbouring symbols that occur often become new symbols, whose rules
say what two symbols they stand for; this repeats on the shorter sequence until
no pair is frequent. Every symbol keeps the number of ids it stands for, so any
stretch of the original ids can be read without expanding what lies before it.
"""

from dataclasses import dataclass

import numpy as np

#: A pair must occur this often in a sequence to get a rule.
FREQUENT = 64
#: The replacement ends when a pass shortens the sequence by less than this share.
LEAST_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """``rules[i]`` holds the two symbols behind symbol ``first_rule + i``, ``lengths[i]`` the number of ids it stands for."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def _frequent_pairs(pairs: np.ndarray, least: int) -> np.ndarray:
    """Pairs that occur ``least`` times or more, the most frequent first."""
    ordered = np.sort(pairs)
    starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(starts, append=len(ordered))
    often = counts >= least
    return ordered[starts[often]][np.argsort(-counts[often], kind="stable")]


def _without_conflicts(pairs: np.ndarray) -> np.ndarray:
    """The pairs whose occurrences cannot overlap with those of a pair before them: no symbol both ends and begins a pair."""
    firsts, seconds, taken = set(), set(), []
    for pair in pairs.tolist():
        first, second = pair >> 32, pair & 0xFFFFFFFF
        if first != second and first not in seconds and second not in firsts:
            firsts.add(first)
            seconds.add(second)
            taken.append(pair)
    return np.array(taken, dtype=np.uint64)


def compress(ids: np.ndarray, first_rule: int, frequent: int = FREQUENT, least_gain: float = LEAST_GAIN) -> Grammar:
    """The grammar of ``ids``, all below ``first_rule``. A pair of two equal ids gets no rule of its own."""
    symbols = ids.astype(np.uint32)
    lengths = np.ones(first_rule, dtype=np.uint32)
    rules = [np.zeros(0, dtype=np.uint64)]
    while len(symbols) > 1:
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32)) | symbols[1:]
        chosen = np.sort(_without_conflicts(_frequent_pairs(pairs, frequent)))
        if not len(chosen):
            break
        begins, ends = np.zeros(len(lengths), dtype=bool), np.zeros(len(lengths), dtype=bool)
        first, second = (chosen >> np.uint64(32)).astype(np.int64), (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
        begins[first], ends[second] = True, True
        at = np.flatnonzero(begins[symbols[:-1]] & ends[symbols[1:]])
        rule = np.minimum(np.searchsorted(chosen, pairs[at]), len(chosen) - 1)
        found = chosen[rule] == pairs[at]
        at, rule = at[found], rule[found]
        symbols[at] = len(lengths) + rule
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(chosen)
        lengths = np.concatenate((lengths, lengths[first] + lengths[second]))
        if len(at) < least_gain * len(keep):
            break
    joined = np.concatenate(rules)
    pairs_of_rules = np.stack((joined >> np.uint64(32), joined & np.uint64(0xFFFFFFFF)), axis=1).astype(np.uint32)
    return Grammar(first_rule, pairs_of_rules, lengths[first_rule:], symbols)


def _rule_ids(grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every rule, end to end, and where each rule begins there."""
    starts = np.cumsum(grammar.lengths, dtype=np.int64) - grammar.lengths
    ids = np.empty(int(grammar.lengths.sum(dtype=np.int64)), dtype=np.uint32)
    at, sizes = starts.tolist(), grammar.lengths.tolist()
    for to, halves in zip(at, grammar.rules.tolist(), strict=True):
        for half in halves:
            rule = half - grammar.first_rule
            size = 1 if rule < 0 else sizes[rule]
            ids[to : to + size] = half if rule < 0 else ids[at[rule] : at[rule] + size]
            to += size
    return ids, starts


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` (without it, to the end) of what was compressed; only symbols that reach into the range are expanded."""
    made = grammar.symbols >= grammar.first_rule
    sizes = np.ones(len(grammar.symbols), dtype=np.int64)
    sizes[made] = grammar.lengths[grammar.symbols[made] - grammar.first_rule]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if stop <= start:
        return np.zeros(0, dtype=np.uint32)
    low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    symbols, sizes, made = grammar.symbols[low:high], sizes[low:high], made[low:high]
    skipped = start - int(ends[low] - sizes[0])
    ids = np.repeat(symbols, sizes)
    rule_ids, starts = _rule_ids(grammar)
    inside = np.repeat(made, sizes)
    # A rule's ids stand in one run of the output; the place in that run leads to the id in the table of rules.
    shift = starts[symbols[made] - grammar.first_rule] - (np.cumsum(sizes[made]) - sizes[made])
    ids[inside] = rule_ids[np.repeat(shift, sizes[made]) + np.arange(int(sizes[made].sum()))]
    return ids[skipped : skipped + stop - start]
