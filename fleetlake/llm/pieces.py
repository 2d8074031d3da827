"""Encoding and decoding with the pieces of a SentencePiece model, with runner-up segmentations.

All ways to cut a text into pieces form a lattice.  The vocabulary is ordered by frequency,
so by Zipf's law a piece at rank ``r`` has a probability in proportion to ``1 / (r + 1)``; the
score of a segmentation is the sum of the logarithms.  A forward Viterbi pass scores the best
way to reach each character.  Those scores are exact heuristics for an A* search that runs
backwards from the end and yields segmentations from best to worst.

Pieces hold spaces only at their start, so a text's lattice is a chain of the lattices of
its words, each with all spaces before it.  Many distinct words take the forward pass together, and only the words
with the closest runners-up can take part in a text's best alternatives.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from math import inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.texts import WORD_SLICE_BYTES, flat_text, gather, list_bounds, map_texts, sums

SPACE = "▁"
# Segmentations of each text, the best one included.
BEST = 4
# Words of more characters than this are cut one by one, and how many characters are cut together.
LONG_WORD, CHARACTERS = 64, 1 << 18
# Words whose runners-up a worker remembers, at most; the first ones are the common ones.
KNOWN_RUNNERS_UP = 40_000
# Bytes of text encoded at once.
ENCODED_BYTES = WORD_SLICE_BYTES // 2
# Ids that are decoded at once: each of their bytes takes a number of its own meanwhile.
DECODED_IDS = 1 << 16


class Pieces:
    """The pieces of a model: ids and scores by text, and the bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        # Score and ids of each piece; None for what only begins a piece.
        self.known_parts: dict[str, tuple[float, tuple[int]] | None] = {}
        self.byte_ids = [0] * 256
        values: list[bytes] = []
        norm = log(sum(1 / (rank + 1) for rank in range(size)))
        for number in range(size):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                self.byte_ids[int(piece[1:-1], 16)] = number
                values.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(number) or model.is_unknown(number):
                values.append(b"")
            else:
                values.append(piece.replace(SPACE, " ").encode())
                if SPACE not in piece.lstrip(SPACE):
                    self.known_parts[piece] = (-log(number + 1) - norm, (number,))
                    for k in range(1, len(piece)):
                        self.known_parts.setdefault(piece[:k])
        self.ranked: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}
        self.byte_score = -log(size) - norm
        self.values = np.frombuffer(b"".join(values), dtype=np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int64)
        self._index_parts()

    def _index_parts(self) -> None:
        """Number ``known_parts``, so that many can be followed at once, character by character.

        Part ``p`` goes on with character ``c`` where ``owner[shift[p] + char[c]]`` is ``p``; ``goal``
        has the longer part there.  Part 0 is empty, and character 0 stands for all that no part has.
        """
        parts = {part: k for k, part in enumerate(["", *self.known_parts])}
        chars = sorted({part[-1] for part in self.known_parts})
        self.char = np.zeros(0x110000, dtype=np.int32)
        self.char[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        code = {c: k for k, c in enumerate(chars, 1)}
        longer: dict[int, list[tuple[int, int]]] = {}
        for part in self.known_parts:
            longer.setdefault(parts[part[:-1]], []).append((code[part[-1]], parts[part]))
        room = 16 * len(parts)
        self.shift = np.zeros(len(parts), dtype=np.int32)
        self.owner, self.goal = np.full(room + len(chars) + 1, -1, dtype=np.int32), np.zeros(room + len(chars) + 1, dtype=np.int32)
        for part, steps in sorted(longer.items(), key=lambda item: -len(item[1])):
            codes, goals = np.array(steps).T
            at = part * 7919 % room
            while (self.owner[at + codes] >= 0).any():
                at = (at + 104729) % room
            self.shift[part], self.owner[at + codes], self.goal[at + codes] = at, part, goals
        found = [(0.0, (-1,)), *(part or (0.0, (-1,)) for part in self.known_parts.values())]
        self.part_score = np.array([score for score, _ in found])
        self.part_id = np.array([ids[0] for _, ids in found], dtype=np.int32)

    def single(self, word: str, start: int) -> tuple[int, float, tuple[int, ...]]:
        """One character as bytes, for where no piece has it."""
        raw = word[start].replace(SPACE, " ").encode()
        return start + 1, len(raw) * self.byte_score, tuple(self.byte_ids[b] for b in raw)

    def edges(self, word: str, start: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """``end, score, ids`` of the pieces that begin at ``start``; bytes where no piece has the character."""
        found = []
        for end in range(start + 1, len(word) + 1):
            part = self.known_parts.get(word[start:end], 0)
            if part == 0:
                break
            if part is not None:
                found.append((end, *part))
        if not found or found[0][0] > start + 1:
            found.append(self.single(word, start))
        return found

    def forward(self, word: str) -> tuple[list[float], list[tuple[int, tuple[int, ...]]], float]:
        """Best score of each prefix, the last step of the best way there, and how much the best
        other segmentation of the whole word loses."""
        size, known = len(word), self.known_parts
        best = [0.0] + [-inf] * size
        second = [-inf] * (size + 1)
        step: list[tuple[int, tuple[int, ...]]] = [(0, ())] * (size + 1)
        for start in range(size):  # as in ``edges``, which would cost a list for each character
            reached, alone = best[start], False
            for end in range(start + 1, size + 1):
                part = known.get(word[start:end], 0)
                if part == 0:
                    break
                if part is not None:
                    alone |= end == start + 1
                    total = reached + part[0]
                    if total > best[end]:
                        second[end], best[end], step[end] = best[end], total, (start, part[1])
                    elif total > second[end]:
                        second[end] = total
            if not alone:
                end, score, ids = self.single(word, start)
                total = reached + score
                if total > best[end]:
                    second[end], best[end], step[end] = best[end], total, (start, ids)
                elif total > second[end]:
                    second[end] = total
        loss, at = inf, len(word)
        while at:
            loss = min(loss, best[at] - second[at])
            at = step[at][0]
        return best, step, loss

    def search(self, word: str, many: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``many`` best segmentations of a word as ``score, ids``, by backward A*.

        A hypothesis is a segmentation of the word's end.  Its rank is how much it must lose
        against the best one: known exactly, since the forward scores complete it.  Among
        equals the longest is taken first, and what can't be among the ``many`` best is left.
        """
        best, step, _ = self.forward(word)
        into: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(len(word) + 1)]
        for start in range(len(word)):
            for end, score, ids in self.edges(word, start):
                into[end].append((start, score, ids))
        found: list[tuple[float, tuple[int, ...]]] = []
        closest = [0.0]  # negated losses of the best completions seen, largest loss first
        agenda: list[tuple] = [(0.0, len(word), 0, None)]
        made = 0
        while agenda and len(found) < many:
            loss, at, _, tail = heappop(agenda)
            if not at:
                ids = []
                while tail:
                    ids.extend(tail[0])
                    tail = tail[1]
                found.append((best[-1] - loss, tuple(ids)))
                continue
            for start, score, ids in into[at]:
                total = loss
                if (start, ids) != step[at]:
                    total += best[at] - (best[start] + score)
                    if len(closest) >= many:
                        if total >= -closest[0]:
                            continue
                        heappop(closest)
                    heappush(closest, -total)
                made += 1
                heappush(agenda, (total, start, made, (ids, tail)))
        return found


@lru_cache(maxsize=2)
def load(path: str) -> Pieces:
    """The pieces of a ``.model`` file, loaded once per Python worker."""
    return Pieces(path)


def best_ids(pieces: Pieces, word: str) -> tuple[tuple[int, ...], float, float]:
    """Ids and score of the best segmentation, and the loss of the runner-up."""
    best, step, loss = pieces.forward(word)
    ids: list[tuple[int, ...]] = []
    at = len(word)
    while at:
        at, last = step[at]
        ids.append(last)
    return tuple(i for part in reversed(ids) for i in part), best[-1], loss


def cut_together(pieces: Pieces, chars: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``best_ids`` of many words: all ids, how many each word has, scores and losses.

    Column ``w`` of ``chars`` holds the ``sizes[w]`` characters of a word; the longest words come first.
    """
    shape = (len(chars) + 1, len(sizes))
    best, second = np.full(shape, -inf), np.full(shape, -inf)
    start, last = np.zeros(shape, dtype=np.int32), np.zeros(shape, dtype=np.int32)
    best[0] = 0.0
    codes = pieces.char[chars]
    codes[np.arange(len(chars))[:, None] >= sizes] = 0
    # A character that no piece has is one step, whose id is its negated number until its bytes are filled in.
    width = np.where(chars == ord(SPACE), 1, 1 + (chars > 0x7F) + (chars > 0x7FF) + (chars > 0xFFFF))

    def reach(end: int, words: np.ndarray, total: np.ndarray, begin: int, ids: np.ndarray) -> None:
        before = best[end, words]
        better = total > before
        second[end, words] = np.where(better, before, np.maximum(second[end, words], total))
        words = words[better]
        best[end, words], start[end, words], last[end, words] = total[better], begin, ids[better]

    for begin in range(len(chars)):
        words = np.arange(int(np.searchsorted(-sizes, -begin)))
        reached, alone, part = best[begin], np.zeros(len(words), dtype=bool), np.zeros(len(words), dtype=np.int32)
        for end in range(begin + 1, len(chars) + 1):
            at = pieces.shift[part] + codes[end - 1, words]
            goes_on = pieces.owner[at] == part
            words, part = words[goes_on], pieces.goal[at[goes_on]]
            if not len(words):
                break
            whole = pieces.part_id[part] >= 0
            ends, piece = words[whole], part[whole]
            reach(end, ends, reached[ends] + pieces.part_score[piece], begin, pieces.part_id[piece])
            if end == begin + 1:
                alone[ends] = True
        words = np.flatnonzero(~alone)
        reach(begin + 1, words, reached[words] + width[begin, words] * pieces.byte_score, begin, -chars[begin, words] - 1)

    loss, at, steps = np.full(len(sizes), inf), sizes.copy(), []
    words = np.arange(len(sizes))
    while len(words):
        end = at[words]
        loss[words] = np.minimum(loss[words], best[end, words] - second[end, words])
        steps.append((words, last[end, words]))
        at[words] = start[end, words]
        words = words[at[words] > 0]
    owners, ids = (np.concatenate([x[k] for x in reversed(steps)]) for k in (0, 1))
    order = np.argsort(owners, kind="stable")
    ids, counts = ids[order], np.bincount(owners, minlength=len(sizes))
    missing = np.flatnonzero(ids < 0)
    if len(missing):
        distinct, which = np.unique(ids[missing], return_inverse=True)
        raw = [pieces.single(chr(-c - 1), 0)[2] for c in distinct.tolist()]
        lengths = np.ones(len(ids), dtype=np.int64)
        lengths[missing] = np.array([len(x) for x in raw])[which]
        first = (np.cumsum(lengths) - lengths)[missing]
        ids = np.repeat(ids, lengths)
        for k in range(4):
            there = lengths[missing] > k
            ids[first[there] + k] = np.array([x[k] if k < len(x) else 0 for x in raw])[which[there]]
        counts = sums(lengths, np.concatenate(([0], np.cumsum(counts))))
    return ids, counts, best[sizes, np.arange(len(sizes))], loss


def cut_words(pieces: Pieces, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``best_ids`` of all words, each with the space before it: all ids, their bounds, scores and losses."""
    chars = np.frombuffer(flat_text(words)[0].tobytes().decode().encode("utf-32-le"), dtype="<i4").copy()
    chars[chars == ord(" ")] = ord(SPACE)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    order = np.argsort(-lengths, kind="stable")
    counts, scores, losses = np.zeros(len(words), dtype=np.int64), np.zeros(len(words)), np.zeros(len(words))
    found, at = [np.zeros(0, dtype=np.int32)], 0
    while at < len(order):
        size = int(lengths[order[at]]) + 1
        if size > LONG_WORD:
            own = order[at:at + 1]
            ids, score, loss = best_ids(pieces, SPACE + words[int(own[0])].as_py().replace(" ", SPACE))
            ids, count = np.array(ids, dtype=np.int32), len(ids)
        else:
            own = order[at:at + CHARACTERS // size]
            table = np.full((size, len(own)), ord(SPACE), dtype=np.int32)
            flat, starts = gather(chars, bounds, own)
            column = np.repeat(np.arange(len(own)), lengths[own])
            table[np.arange(len(flat)) - starts[column] + 1, column] = flat
            ids, count, score, loss = cut_together(pieces, table, lengths[own] + 1)
        found.append(ids)
        counts[own], scores[own], losses[own] = count, score, loss
        at += len(own)
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    ids, ends = gather(np.concatenate(found), np.concatenate(([0], np.cumsum(counts[order]))), place)
    return ids, ends, scores, losses


def alternatives(pieces: Pieces, words: list[str], places: list[int], many: int) -> list[tuple[float, list]]:
    """The ``many`` best changes to a text's best segmentation, as ``loss, [(place, ids)]``.

    ``words`` stand at ``places`` and have the closest runners-up of the text.  The sums of
    their losses are taken from a heap in ascending order; no change at all comes first and
    is left out.
    """
    options = []
    for word in words:
        ranked = pieces.ranked.get((word, many + 1))
        if ranked is None:
            ranked = pieces.search(word, many + 1)
            if len(pieces.ranked) < KNOWN_RUNNERS_UP:
                pieces.ranked[word, many + 1] = ranked
        options.append([(ranked[0][0] - score, ids) for score, ids in ranked])
    start = (0,) * len(words)
    agenda, seen, found = [(0.0, start)], {start}, []
    while agenda and len(found) <= many:
        loss, choice = heappop(agenda)
        found.append((loss, [(place, option[k][1]) for place, option, k in zip(places, options, choice) if k]))
        for k in range(len(words)):
            step = (*choice[:k], choice[k] + 1, *choice[k + 1:])
            if step[k] < len(options[k]) and step not in seen:
                seen.add(step)
                heappush(agenda, (sum(option[n][0] for option, n in zip(options, step)), step))
    return found[1:]


def decode(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """The texts of runs of ids, without the space that encoding puts before each text."""
    at = np.concatenate(([0], np.cumsum((pieces.bounds[1:] - pieces.bounds[:-1])[ids])))
    data = b"".join(gather(pieces.values, pieces.bounds, ids[k:k + DECODED_IDS])[0].tobytes() for k in range(0, len(ids), DECODED_IDS))
    cuts = at[bounds].tolist()
    return [data[a + 1:b] for a, b in zip(cuts[:-1], cuts[1:])]


def spaced_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, each with the spaces before it but for one, and each text's bounds.

    Spaces at the end of a text are a word of their own.
    """
    words = pc.split_pattern(texts, " ")
    flat, bounds = words.flatten(), list_bounds(words)
    kept = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    kept[bounds[1:] - 1] = True
    if kept.all():
        return flat, bounds
    places = np.flatnonzero(kept)
    spaces = pc.binary_repeat(pa.scalar(" "), pa.array(np.diff(places, prepend=-1) - 1))
    return (pc.binary_join_element_wise(spaces, flat.take(pa.array(places)), ""),
            np.concatenate(([0], np.cumsum(kept)))[bounds])


CHANGES = "array<struct<score:double,changes:array<struct<first:int,count:int,ids:array<int>>>>>"


def encode_documents(docs: DataFrame, path: str, many: int = BEST) -> DataFrame:
    """``doc_id, n_tokens, ids, score, alternatives, restored`` for every row of ``docs(doc_id, text)``.

    ``ids`` is the best segmentation and ``score`` its log-probability.  ``alternatives`` has
    the next ``many - 1`` segmentations from best to worst; each lists the stretches of
    ``ids`` (first place and count) that other ids replace.  ``restored`` tells whether the
    decoded ids give the exact text; only texts that hold the character U+2581 do not, since
    it stands for a space.  NULL and empty texts have no ids.  Repeated rows and NULL ids are
    kept; other columns are ignored.
    """
    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        pieces, texts = load(path), part.column("text")
        words, bounds = spaced_words(texts)
        coded = words.dictionary_encode()
        flat, ends, scores, losses = cut_words(pieces, coded.dictionary)
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
        ids, at = gather(flat, ends, codes)
        rows: list[tuple] = []
        for k, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if not filled[k]:
                rows.append(([], 0.0, []))
                continue
            own = codes[first:last]
            total, loss = float(scores[own].sum()), losses[own]
            closest = (np.argpartition(loss, many - 2)[:many - 1] if 2 <= many <= len(loss) else np.arange(len(loss)))
            closest = [int(c) for c in closest if loss[c] < inf] if many > 1 else []
            other = alternatives(pieces, [SPACE + coded.dictionary[int(own[c])].as_py().replace(" ", SPACE) for c in closest], closest, many - 1)
            rows.append((ids[at[first]:at[last]], total, [
                {"score": total - less, "changes": [
                    {"first": int(at[first + place] - at[first]), "count": int(at[first + place + 1] - at[first + place]),
                     "ids": list(new)} for place, new in sorted(changes)]} for less, changes in other]))
        starts = at[bounds]
        restored = [a == b for a, b in zip(decode(pieces, ids, starts), texts.cast(pa.binary()).to_pylist())]
        counts = np.array([len(r[0]) for r in rows], dtype=np.int64)
        values = np.concatenate([np.zeros(0, np.int32), *(r[0] for r in rows)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32)),
                                         pa.array(values))
        change = pa.struct([("first", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), lists, pa.array([r[1] for r in rows], pa.float64()),
             pa.array([r[2] for r in rows], pa.list_(pa.struct([("score", pa.float64()),
                                                               ("changes", pa.list_(change))]))),
             pa.array(restored, pa.bool_())],
            ["doc_id", "n_tokens", "ids", "score", "alternatives", "restored"])

    return map_texts(docs.withColumn("doc_id", F.col("doc_id").cast("long")), encode,
                     f"doc_id long, n_tokens long, ids array<int>, score double, alternatives {CHANGES}, "
                     "restored boolean", "doc_id", size=ENCODED_BYTES)
